"""Corpus operators on small rows: odd and empty tables, and results against plain Python."""

from __future__ import annotations

import random
import re
import time
import unicodedata
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventpipe.llm import backoff_model, scratch, shingles
from eventpipe.llm.backoff_model import discounts, fit_backoff_model, score_texts
from eventpipe.llm.bin_packing import best_fit, pack
from eventpipe.llm.components import connected_components
from eventpipe.llm.decontamination import align, align_all, contaminated
from eventpipe.llm.jaccard_join import CELL_BITS, _shared_buckets, near_duplicates
from eventpipe.llm.main_text import main_text
from eventpipe.llm.queries import packing_query
from eventpipe.llm.sharding import lookup_table
from eventpipe.llm.surrogates import replace_personal_data
from eventpipe.llm.words import words_of

# All texts, names and contact data here are made up for these tests.
_draw = random.Random(5)
VOCABULARY = ["".join(_draw.choices("abcdefghiklmnoprstu", k=_draw.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


LONG = prose(120, 1)
EDITED = LONG.replace(LONG.split()[60], "changed", 1)
ODD = [
    (1, LONG),
    (2, EDITED),
    (3, LONG),
    (3, LONG),
    (None, LONG),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "word"),
    (8, "12 34 !?"),
    (9, prose(30_000, 2)),
    (10, prose(90, 3) + "\n" + prose(70, 4)),
    (11, prose(40, 5) + "\n" + prose(70, 4)),
]


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *(F.lit(1).alias(c) for c in ("id", "n", "set_id", "row", "score", "bucket", "group", "quality"))).select(
        "*", F.lit("en").alias("lang"), F.lit("s").alias("source")
    )


ONE_ROW_EACH = {"near duplicates", "language", "quality", "shards", "personal data", "model", "main text"}


def test_words_match_a_regular_expression():
    texts = ["Ab  cd\x0b\x85é", None, "", " x", "tail ", " one two"]
    words = words_of(pa.array(texts))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    assert found == [w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert np.diff(words.first).tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_near_duplicates_match_all_pairs(spark):
    rows = []
    for i in range(60):
        words = prose(60, i // 6).split()
        for _ in range(i % 6):
            words[random.Random(i).randrange(60)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(56)} for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, rows)).collect()}
    assert found == root and len(set(root.values())) < 60


def test_a_group_of_near_copies_takes_one_check_for_each(spark, monkeypatch):
    def copy(i):
        places = random.Random(i).sample(range(5, 95, 5), 2)
        return " ".join(f"edit{i}" if k in places else w for k, w in enumerate(prose(100, 70).split()))

    checked = []

    def counted(pairs, *others):
        checked.append(pairs.count())
        return linked(pairs, *others)

    linked = shingles._linked
    monkeypatch.setattr(shingles, "_linked", counted)
    # Each copy is similar to the first text, but hardly any two copies are similar to each other.
    rows = [(0, prose(100, 70))] + [(i, copy(i)) for i in range(1, 41)]
    assert {r.component_id for r in near_duplicates(table(spark, rows)).collect()} == {0}
    assert checked == [40, 0]


def test_only_different_texts_share_shingles(spark):
    rows = spark.createDataFrame([(1, prose(60, 71)), (2, prose(60, 71)), (3, prose(60, 72))], "id long, text string")
    counts = spark.sparkContext.broadcast(np.zeros(1 << CELL_BITS, dtype=np.int64))
    for more, shared in (([], 0), ([(4, prose(60, 71) + " more")], 12)):
        docs = rows.union(spark.createDataFrame(more, rows.schema))
        assert _shared_buckets(docs, shingles.set_ids(docs, 5), 5, 80, counts).count() == shared


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {k: 100 for k in range(100, 140)}


def test_an_edited_benchmark_item_is_found_and_clean_text_is_not(spark):
    item = prose(40, 50).split()
    edited = [w if k % 8 else "new" for k, w in enumerate(item)]
    rows = [(1, f"{prose(90, 51)} {' '.join(edited).upper()} {prose(90, 52)}"), (2, prose(300, 53))]
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated(table(spark, rows), bench).collect()] == [(1, 7)]


def test_a_benchmark_item_with_every_sixth_word_changed_is_found(spark):
    item = prose(40, 54).split()
    edited = [w if k % 6 != 3 else f"new{k}" for k, w in enumerate(item)]
    rows = [(1, f"{prose(90, 55)} {' '.join(edited)} {prose(90, 56)}"), (2, f"{prose(50, 57)} {' '.join(item)}"), (3, prose(300, 58))]
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in contaminated(table(spark, rows), bench).collect()}
    assert found.keys() == {1, 2} and found[1] >= 0.7 and found[2] == 1


def test_alignment_scores_match_the_plain_recurrence():
    draw = np.random.default_rng(3)
    for _ in range(20):
        a, b = draw.integers(0, 4, 12), draw.integers(0, 4, 20)
        h = np.zeros((13, 21), int)
        for i in range(12):
            for j in range(20):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert align(a, b) == h.max() / 24


def test_alignment_of_many_pairs_equals_that_of_each():
    draw = np.random.default_rng(4)
    items, texts = ([draw.integers(10, 14, n) for n in draw.integers(0, 30, 40)] for _ in range(2))
    assert align_all(items, texts).tolist() == [align(a, b) for a, b in zip(items, texts)]


class PlainKatz:
    """The backoff recursion on dictionaries, one word at a time."""

    def __init__(self, texts):
        self.runs = [Counter(), Counter(), Counter()]
        for text in texts:
            chain = self.chain(text)
            for k, runs in enumerate(self.runs):
                runs.update(tuple(chain[i : i + k + 1]) for i in range(len(chain) - k))
        self.words = {w: n for (w,), n in self.runs[0].items() if w != "<start>"}
        self.mass = sum(self.words.values()) + len(self.words) + 1
        self.factors = [discounts(Counter(runs.values())) for runs in self.runs]

    @staticmethod
    def chain(text):
        return ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "<end>"]

    def probability(self, context, word):
        if not context:
            return (self.words.get(word, 0) + 1) / self.mass
        runs, factors = self.runs[len(context)], self.factors[len(context)]
        seen = {w: runs[(*context, w)] for w in self.words if runs[(*context, w)] >= 2}
        if not seen:
            return self.probability(context[1:], word)
        total = self.runs[len(context) - 1][context]
        shares = {w: n * factors.get(n, 1) for w, n in seen.items()}
        given = min(sum(shares.values()), total - 0.5)
        if word in seen:
            return shares[word] * given / sum(shares.values()) / total
        known = sum(self.probability(context[1:], w) for w in seen)
        return (1 - given / total) / (1 - known) * self.probability(context[1:], word)

    def score(self, text):
        chain = self.chain(text)
        return sum(np.log10(self.probability(tuple(chain[max(i - 2, 0) : i]), chain[i])) for i in range(1, len(chain)))


@pytest.mark.parametrize("most_sent", [0, 40, 1 << 19])
def test_backoff_scores_equal_the_plain_recursion(spark, monkeypatch, most_sent):
    monkeypatch.setattr(backoff_model, "MOST_SENT", most_sent)
    monkeypatch.setattr(backoff_model, "_GROUP", 100)
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abcdefg", weights=[9, 7, 5, 3, 2, 1, 1], k=draw.randint(0, 14))) for _ in range(60)]
    plain = PlainKatz([*texts, None])
    for context in [(), ("a",), ("<start>",), ("a", "b"), ("<start>", "a"), ("g", "f"), ("b", "b")]:
        assert sum(plain.probability(context, w) for w in [*plain.words, "unknown"]) == pytest.approx(1)
    model = fit_backoff_model(table(spark, list(enumerate([*texts, None]))))
    odd = [*texts[:20], "A B a new b a", "", None, "new", texts[0]]
    found = {r.doc_id: r for r in score_texts(table(spark, list(enumerate(odd))), model).collect()}
    assert len(found) == len(odd)
    for i, text in enumerate(odd):
        chain = plain.chain(text)[1:]
        assert found[i].score == pytest.approx(plain.score(text))
        assert found[i].base_score == pytest.approx(sum(np.log10(plain.probability((), w)) for w in chain))
        assert (found[i].n_tokens, found[i].n_known) == (len(chain), sum(w in plain.words for w in chain))


def test_discounts_stay_between_zero_and_one():
    for numbers in ({}, {1: 5}, {1: 100, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5}, {1: 1, 2: 50, 6: 9}):
        assert all(0 < v < 1 for v in discounts(numbers).values())


def test_best_fit_keeps_conflicts_apart_and_takes_the_tightest_bin():
    assert best_fit([6, 5, 4], ["a", "b", "c"], [None] * 3, 10) == [0, 1, 0]
    assert best_fit([6, 5, 4], ["a", "b", "a"], [None] * 3, 10) == [0, 1, 1]
    assert best_fit([6, 4], ["a", "b"], [9, 9], 10) == [0, 1]


def test_packing_covers_each_text_and_no_bin_overflows(spark):
    found = pack(table(spark, ODD), capacity=100).toPandas()
    assert found.groupby("bin")["length"].sum().max() <= 100
    assert found[found.doc_id == 9]["length"].sum() == 30_001


def test_near_copies_from_different_sources_are_packed_apart(spark, tmp_path):
    text = prose(60, 70)
    rows = [(1, text, "a"), (2, f"{text} more", "b"), (3, text.upper(), "c"), (4, prose(60, 71), "d"), (5, None, "e"), (6, "", "f")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    bins = {r.doc_id: r.bin for r in packing_query(spark, str(tmp_path)).collect()}
    assert len(bins) == 6 and len({bins[1], bins[2], bins[3]}) == 3 == len(set(bins.values()))


def test_lookup_table_is_even_and_stable():
    before = lookup_table([str(i) for i in range(10)], 1009)
    after = lookup_table([str(i) for i in range(9)], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.15 * 1009
    with pytest.raises(ValueError):
        lookup_table(["a", "a"])


def test_main_text_leaves_out_what_surrounds_the_article():
    around = "<nav>Menu, a, b</nav><div class='cookie-notice'>We use cookies, yes, we do.</div>"
    page = f"<body>{around}<div id=m><h1>A &amp; B</h1><p>First,  text\n here.<p>Last <b>one</b>.</div><div class=comments><p>Me, too!</div>"
    assert main_text(page) == "A & B First, text here. Last one."


@pytest.mark.parametrize("around", ["article", "main", "div", "body"])
def test_main_text_keeps_what_stands_beside_a_long_list_or_section(around):
    items = "".join(f"<li>Item {i}, which is long, has commas, and says much.</li>" for i in range(20))
    short = "<section><h2>Short part</h2><p>Few words.</p></section>"
    inner = f"<h1>Title</h1><p>One paragraph, before.</p><ul>{items}</ul>{short}<p>One paragraph, after.</p>"
    page = f"<nav>Menu</nav><{around}>{inner}</{around}><footer>Imprint</footer>"
    page = page if around == "body" else f"<body>{page}</body>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", inner).split())


def test_main_text_leaves_out_links_beside_the_article():
    text = "<p>A paragraph, which is long, has commas, and says much.</p>" * 5
    page = f"<body><div><div><a href=a>Other page</a> <a href=b>One more</a></div><h1>Title</h1><div>{text}</div></div></body>"
    assert main_text(page) == "Title " + " ".join(re.sub("<[^>]*>", " ", text).split())


def test_surrogates_keep_format_and_identity(spark):
    text = "Write to ann.lee@mail.example.com or +1 (555) 010-9999. ANN.LEE@MAIL.EXAMPLE.COM met Mrs. Jane Roe at 10.1.2.3."
    rows = [(1, text), (2, "ann.lee@mail.example.com, bob@mail.example.com"), (3, "version 2.0, in 2024")]
    one, two, three = (r.text for r in replace_personal_data(table(spark, rows), "key").orderBy("doc_id").collect())
    emails = re.findall(r"[\w.]+@[\w.]+\.com", one + " " + two, re.IGNORECASE)
    assert len(emails) == 4 and len({e.lower() for e in emails}) == 2 and emails[1] == emails[0].upper()
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}\. ", one) and re.search(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]+ at \d+\.\d+\.\d+\.\d+\.$", one)
    assert not re.search(r"ann\.lee|Jane|Roe|9999|10\.1\.2\.3", one, re.IGNORECASE) and three == rows[2][1]


def test_surrogates_replace_names_of_every_script(spark):
    # Made-up names, one for each script or kind of letter.
    names = ["Mr Νίκος Παππάς", "Mr Νίκος", "Mrs Անի Պետրոսյան", "Herr Jörg Größ", "господин Юрій Їжак", "Ms Łucja Żółć", "Mr Ññ"]
    rows = [(i, f"{name}, once") for i, name in enumerate(names)] + [(98, "tel. +٣٠ ٢١٠ ٥٥٥ ٠١٢٣"), (99, "李雷@mail.example.com")]
    found = {r.doc_id: r.text for r in replace_personal_data(table(spark, rows), "key").collect()}
    for i, name in enumerate(names):
        title, *old = name.split()
        assert found[i].startswith(title + " ") and found[i].endswith(", once")
        new = found[i].removesuffix(", once").split()[1:]
        assert len(new) == len(old) and new[-1] != old[-1]
        for a, b in zip("".join(old[-1:]), "".join(new[-1:])):
            assert unicodedata.name(a).split()[0] == unicodedata.name(b).split()[0] and a.isupper() == b.isupper()
    assert re.fullmatch(r"tel\. \+[٠-٩]{2} [٠-٩]{3} [٠-٩]{3} [٠-٩]{4}", found[98]) and "٢١٠ ٥٥٥" not in found[98]
    assert re.fullmatch(r"[一-鿿]{2}@[a-z]{4}\.[a-z]{7}\.com", found[99]) and "李雷" not in found[99]


def test_short_names_get_longer_surrogates_when_their_forms_run_out(spark):
    # Made-up names: every one of the 105 forms that "Li" can take is in use.
    names = [f"Mr {a}{b}" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    found = [r.text for r in replace_personal_data(table(spark, list(enumerate(names))), "key").collect()]
    assert len(set(found)) == len(names) and not set(found) & set(names)
    assert all(re.fullmatch("Mr [A-Z][a-z]+", name) for name in found)


@pytest.mark.parametrize("names", ["content has-sidebar", "post no-comments", "layout-with-sidebar", "entry sidebar-right"])
def test_main_text_keeps_an_article_whose_class_names_tell_the_layout(names):
    text = "<p>A paragraph, which is long, has commas, and says much.</p>" * 3
    page = f"<body><div class='{names}'>{text}</div><div class='post-comments'><p>Me, too, and more, much more!</p></div></body>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", text).split())


def test_main_text_takes_time_in_proportion_to_unclosed_tags():
    items = "".join(f"<li>Item {i}, as said" for i in range(100_000))
    start = time.process_time()
    found = main_text(f"<body><nav><ul><li>Menu</ul></nav><ul>{items}</ul><div>" + "<div></b></section>" * 20_000)
    assert found.startswith("Item 0, as said Item 1, as said") and found.endswith("Item 99999, as said")
    assert time.process_time() - start < 10


def test_main_text_ends_cells_and_rows_as_browsers_do():
    rows = "<tr><td class=sidebar>Menu<td><table><tr><td>Inner, one<td>two</table><p>A long paragraph, with commas, and more.<tr><td>Last, cell"
    assert main_text(f"<body><table>{rows}</table></body>") == "Inner, one two A long paragraph, with commas, and more. Last, cell"


def test_surrogates_keep_who_is_meant(spark):
    # Made-up people and account numbers.
    text = "Mr Adam Stone came. Mr Stone sat, Adam Stone spoke, and Stone left with Mrs Eve Stone. Stonewall stood."
    rows = [(1, text), (2, "Mr Carl Stone; Stone age"), (3, "Adam Stone has no title here"), (4, "GB29 NWBK 6016 1331 9268 19, FR1420041010050500013M02606.")]
    found = {r.doc_id: r.text for r in replace_personal_data(table(spark, rows), "key").collect()}
    shape = r"Mr (\w+) (\w+) came\. Mr \2 sat, \1 \2 spoke, and \2 left with Mrs (\w+) \2\. Stonewall stood\."
    adam, stone, eve = re.fullmatch(shape, found[1]).groups()
    carl = re.fullmatch(rf"Mr (\w+) {stone}; {stone} age", found[2])[1]
    assert len({adam, stone, eve, carl, "Adam", "Stone", "Eve", "Carl"}) == 8 and found[3] == rows[2][1]
    assert re.fullmatch(r"[A-Z]{2}\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d, [A-Z]{2}\d{19}\w{8}\.|[A-Z]{2}\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d, [A-Z]{2}\w{25}\.", found[4])
    assert "NWBK" not in found[4] and "2004101005" not in found[4]


def test_surrogates_leave_columns_with_any_name(spark):
    docs = table(spark, [(1, "10.1.2.3"), (2, None)]).select("*", *(F.lit(7).alias(c) for c in ("digest_", "new_", "at", "entity", "_md5", "found")))
    rows = replace_personal_data(docs.withColumn("n_replaced", F.lit("old")), "key", count="n_replaced").collect()
    assert {(r.doc_id, r.digest_, r.new_, r.at, r.entity, r._md5, r.n_replaced) for r in rows} == {(1, 7, 7, 7, 7, 7, 1), (2, 7, 7, 7, 7, 7, 0)}
    with pytest.raises(ValueError):
        replace_personal_data(docs, "")


def test_near_duplicates_delete_the_sets_that_they_compared(spark, monkeypatch):
    folders = []

    def noted(spark, label, named=scratch.work_dir):
        folders.append(named(spark, label))
        return folders[-1]

    monkeypatch.setattr(scratch, "work_dir", noted)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(4)]
    assert {r.component_id for r in near_duplicates(table(spark, rows)).collect()} == {0}
    compared = [f for f in folders if "/sets-" in f or "/buckets-" in f or "/pairs-" in f]
    left = [f for f in compared if list(Path(f.removeprefix("file:")).glob("rows/*.parquet"))]
    # One table of sets is part of the result.
    assert len(compared) > 4 and len(left) == 1 and "/sets-" in left[0]


def test_backoff_model_shuffles_few_runs_that_occur_once(spark):
    texts = [f"a b c d {' '.join(f'w{i}x{k}' for k in range(50))}" for i in range(20)]
    rows = table(spark, list(enumerate(texts))).select("text")
    words = backoff_model._word_counts(rows).localCheckpoint()
    with scratch.Steps() as steps:
        plan = backoff_model._run_counts(rows, 2, 0, words, steps)
        counts = plan.collect()
        blocks = steps.broadcasts[0].value
    # START a, a b, b c and c d; the words that occur once are not in the filter.
    assert sorted(r.n for r in counts) == [20] * 4
    assert sum(int(word).bit_count() for word in blocks) <= 6


def test_equal_texts_in_different_batches_are_scored_alike(spark):
    texts = ["a b c a b", "A B c a b", "a b c a b", None, "", "b c"] * 5
    rows = table(spark, list(enumerate(texts))).repartition(7)
    found = {r.doc_id: r for r in score_texts(rows, fit_backoff_model(rows)).collect()}
    assert len(found) == 30
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len((text or "").split()) + 1 == found[i].n_known
        assert found[i].score == pytest.approx(found[i % 6].score)
