"""Replace personal data and secrets by made-up values of the same kind.

Entities are found by patterns.  A keyed hash of each one picks its surrogate,
so the same entity has the same surrogate in all documents, and nobody without
the key can compute it.  Surrogates keep the entity's format: digits stay
digits, letters keep their case and script, whatever script it is.  Different
entities never share a surrogate, and no surrogate is another document's real value.

People are known by a title such as "Mr".  Each part of a name is an entity of
its own, and a text that names somebody with a title has that name's parts
replaced wherever they stand: "Mr Adam Stone", "Mr Stone" and "Adam Stone" still
tell of one man.  A first name keeps the gender that its title tells.

All steps are built-in functions, joins and aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.scratch import kept, unused_names

#: What is looked for, most specific kind first.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\d)",
    "iban": r"\b(?=(?:[ A-Z]*\d){8})[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
    "card": r"(?<![\w.])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?!\w)",
    "phone": r"(?<![\w.])\+?(?:\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "secret": r"(?<!\w)(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|sk-\w{20,}|[0-9a-fA-F]{32,128})(?!\w)",
}
#: What the kinds start with.  A look at one character spares most places in a text a try of the patterns.
_STARTS = {"(?=[0-9+(])": "ip card phone ssn secret", "": "email", r"\b(?=[A-Za-z])": "iban secret"}
_PLAIN = "|".join(f"{start}(?:{'|'.join(PATTERNS[k] for k in kinds.split())})" for start, kinds in _STARTS.items())
#: Titles by the gender that they tell.
TITLES = {"man": "Mr|Herr|Señor|Monsieur|[Гг]осподин", "woman": "Mrs|Ms|Frau|Señora|Madame|[Гг]оспожа"}
_NAME = r"\p{Lu}\p{Ll}+"
_TITLED = rf"\b(?:{'|'.join(TITLES.values())})\.? ({_NAME}(?: {_NAME})?)"
#: A text without a digit, an @ and all of these has no entity.
_TITLES = ["Mr", "Ms", "Herr", "Frau", "Señor", "Monsieur", "Madame", "осподин", "оспожа"]
#: First names by gender and script.
FIRST_NAMES = {
    ("man", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Leo Martin Oscar Paul Robert Simon Thomas Victor",
    ("woman", "latin"): "Alice Bella Clara Diana Emma Flora Helen Irene Julia Laura Maria Nina Olivia Rosa Sara Vera",
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Сергей Юрий",
    ("woman", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Лидия Мария Нина Ольга Полина Рита Софья Юлия",
}
#: Letters that replace each other, in lower case: vowels and consonants of three scripts.
#: Others are replaced by their neighbours in Unicode, see :func:`_neighbour`.
_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
#: Tries to find a free surrogate for an entity.
MOST_TRIES = 50
#: SQL for the characters by which a surrogate is longer than its entity.  A short name or address has
#: few forms; when the first tries find none free, longer ones follow.
_LONGER = "greatest(try - 4, 0) div 4"


def _kind(entity: str) -> str:
    whens = " ".join(f"WHEN {entity} RLIKE '(?U)^(?:{p.replace(chr(92), chr(92) * 2)})$' THEN '{k}'" for k, p in PATTERNS.items())
    return f"CASE {whens} ELSE 'other' END"


def _neighbour(folded: str, draw: str) -> str:
    """SQL for a letter or digit of the script and class of ``c``, one of the 32 code points around it.

    Scripts fill whole rows of code points, so these are of the same script.
    Only letters that survive a change of case and back are drawn.
    """
    kind = r"CASE WHEN c RLIKE '\\p{Nd}' THEN '^\\p{Nd}$' WHEN c RLIKE '[\\p{Lu}\\p{Ll}\\p{Lt}]' THEN '^\\p{Lu}$' ELSE '^\\p{Lo}$' END"
    around = f"transform(sequence(0, 31), j -> decode(unhex(lpad(hex(ascii({folded}) div 32 * 32 + j), 8, '0')), 'UTF-32'))"
    alike = rf"filter({around}, d -> upper(d) RLIKE {kind} AND lower(upper(d)) = d AND NOT d RLIKE '\\p{{Lu}}')"
    return f"coalesce(transform(array({alike}), a -> try_element_at(a, cast(1 + {draw} % greatest(size(a), 1) AS int)))[0], 'x')"


def _reshaped(value: str, kind: str) -> str:
    """SQL for a value with each digit and letter replaced by one of its class, as the hash ``h`` picks."""
    draw = "cast(conv(substr(h, 1 + pmod(i * 3, 126), 3), 16, 10) AS int)"
    upper, folded = "c <> lower(c)", "lower(upper(c))"
    whens = [f"WHEN c RLIKE '[0-9]' THEN cast(if(i = 0, 1 + {draw} % 9, {draw} % 10) AS string)"]
    whens.append(f"WHEN {kind} = 'secret' AND lower(c) RLIKE '[a-f]' THEN substr('abcdef', 1 + {draw} % 6, 1)")
    for letters in _LETTERS:
        whens.append(f"WHEN instr('{letters}', {folded}) > 0 THEN substr('{letters}', 1 + {draw} % {len(letters)}, 1)")
    whens.append(rf"WHEN c RLIKE '[\\p{{L}}\\p{{Nd}}]' THEN {_neighbour(folded, draw)}")
    drawn = f"CASE {' '.join(whens)} ELSE c END"
    return f"array_join(transform(split({value}, ''), (c, i) -> if({upper}, upper({drawn}), {drawn})), '')"


def _surrogate() -> str:
    """SQL for the surrogate of ``entity`` of ``kind`` under the hash ``h`` at the given ``try``."""
    octets = "transform(sequence(0, 3), i -> cast(1 + cast(conv(substr(h, 1 + i * 4, 4), 16, 10) AS int) % 254 AS string))"
    ending = "regexp_extract(entity, '[.][^.]*$', 0)"
    # The few first names are soon taken; later tries put syllables before them, which leaves the gendered endings.
    listed = {
        rf"kind = 'first name, {gender}' AND entity RLIKE '^\\p{{Is{script}}}'": (names, "ba" if script == "latin" else "ба")
        for (gender, script), names in FIRST_NAMES.items()
    }
    syllables = " ".join(f"WHEN {case} THEN repeat('{syllable}', (try + 1) div 2)" for case, (_, syllable) in listed.items())
    email = f"concat(repeat('x', {_LONGER}), left(entity, length(entity) - length({ending})))"
    drawn = _reshaped(f"(CASE WHEN kind = 'email' THEN {email} {syllables} ELSE {_longer('entity')} END)", "kind")
    firsts = " ".join(
        f"WHEN {case} THEN split('{names}', ' ')[cast(conv(substr(h, 100, 4), 16, 10) AS int) % {len(names.split())}]"
        for case, (names, _) in listed.items()
    )
    whole = f"concat({drawn}, CASE WHEN kind = 'email' THEN {ending} {firsts} ELSE '' END)"
    named = f"transform(array({whole}), w -> if(kind LIKE 'first name%', initcap(w), w))[0]"
    return f"CASE WHEN kind = 'ip' THEN array_join({octets}, '.') ELSE {named} END"


def _longer(value: str) -> str:
    """SQL for a value with its last character repeated as often as the try asks for."""
    return f"concat({value}, repeat(right({value}, 1), {_LONGER}))"


def choose_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each distinct value of ``entity``: (entity, kind, surrogate).

    ``entities`` has the columns ``entity`` and ``kind``; a null kind is told by
    the entity's form.  An entity whose surrogate is taken, or is itself an
    entity, tries the next one until all differ.  Case does not tell entities
    apart: values that differ only in case get surrogates that differ only in case.
    """
    found = entities.where("entity IS NOT NULL").groupBy("entity").agg(F.min("kind").alias("kind"))
    found = found.withColumn("kind", F.coalesce("kind", F.expr(_kind("entity"))))
    known = kept(found.withColumn("try", F.lit(0)), "entities")
    for _ in range(MOST_TRIES):
        h = F.sha2(F.concat_ws("|", F.lit(key), "kind", "try", F.lower("entity")), 512)
        chosen = kept(known.withColumn("h", h).withColumn("surrogate", F.expr(_surrogate())).drop("h"), "surrogates")
        own, other = F.lower("entity").alias("name"), F.lower("surrogate").alias("taken")
        shared = chosen.groupBy(other).agg(F.min(F.lower("entity")).alias("first"), F.max(F.lower("entity")).alias("last"))
        real = shared.join(chosen.select(own).distinct(), F.col("taken") == F.col("name"), "left")
        clashes = kept(real.where("first <> last OR name IS NOT NULL").select("taken", "first", F.col("name").isNotNull().alias("real")), "clashes")
        if clashes.isEmpty():
            return chosen.drop("try")
        again = chosen.join(clashes, F.lower("surrogate") == F.col("taken"), "left")
        moved = F.coalesce(F.col("real") | (F.lower("entity") != F.col("first")), F.lit(False))
        known = kept(again.select("entity", "kind", (F.col("try") + moved.cast("int")).alias("try")), "entities")
    raise RuntimeError(f"some entities have no surrogate of their own after {MOST_TRIES} tries")


def _names(text: Column, titled: str, group: int = 1) -> Column:
    """The distinct words in one group of all matches of ``titled``; none in a text without a title."""
    likely = reduce(lambda a, b: a | b, [text.contains(title) for title in _TITLES])
    found = F.array_join(F.regexp_extract_all(text, F.lit(f"(?U){titled}"), F.lit(group)), " ")
    return F.when(likely & (found != ""), F.array_distinct(F.split(found, " "))).otherwise(F.array().cast("array<string>"))


def _pattern(text: Column) -> Column:
    """The pattern of all entities in a text, the names that it has with a title among them."""
    names = _names(text, _TITLED)
    known = F.concat(F.lit(rf"(?U){_PLAIN}|(?<!\p{{L}})(?=\p{{Lu}})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, known).otherwise(f"(?U){_PLAIN}")


def _entities(text: Column) -> Column:
    """All entities of a text in order, each with its kind if it is part of a name."""
    firsts = {g: _names(text, rf"\b(?:{titles})\.? ({_NAME}) {_NAME}") for g, titles in TITLES.items()}

    def with_kind(entity: Column) -> Column:
        found = F.when(F.array_contains(firsts["man"], entity), "first name, man")
        found = found.when(F.array_contains(firsts["woman"], entity), "first name, woman")
        found = found.when(entity.rlike(f"(?U)^{_NAME}$"), "surname")
        return F.struct(entity.alias("entity"), found.alias("kind"))

    return F.transform(F.regexp_extract_all(text, _pattern(text), F.lit(0)), with_kind)


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text", count: str | None = None) -> DataFrame:
    """Replace all entities in the texts; other rows and columns stay as they are, whatever their names.

    ``key`` is a secret: the same key gives the same surrogates for the same
    table.  With ``count``, a column of that name has the number of replaced
    entities, in place of one that exists.  A null text stays null, an empty
    table stays empty, and repeated rows stay repeated.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text = F.col(text_column)
    likely = text.rlike(r"[\p{Nd}@]")
    for title in _TITLES:
        likely = likely | text.contains(title)
    has = F.coalesce(likely & text.rlike(f"(?U){_PLAIN}|{_TITLED}"), F.lit(False))
    clean, flagged = docs.where(~has), docs.where(has)
    # Equal texts get equal replacements, so entities are kept once per distinct text.
    digest, new = unused_names(docs, "digest", "new")
    places = flagged.select(F.md5(text).alias(digest), _entities(text).alias("found")).distinct()
    places = kept(places.select(digest, F.posexplode("found").alias("at", "found")).select(digest, "at", "found.*"), "entity-places")
    surrogates = choose_surrogates(places.select("entity", "kind"), key)
    by_text = places.join(surrogates.select("entity", "surrogate"), "entity").groupBy(digest)
    by_text = by_text.agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias(new))
    between = F.split(text, _pattern(text), -1)
    parts = F.zip_with(between, F.col(f"{new}.surrogate"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    flagged = flagged.withColumn(digest, F.md5(text)).join(by_text, digest)
    others = [c for c in docs.columns if c != count]
    columns = [F.array_join(parts, "").alias(c) if c == text_column else F.col(c) for c in others]
    if count is None:
        return clean.unionByName(flagged.select(*columns))
    return clean.select(*others, F.lit(0).alias(count)).unionByName(flagged.select(*columns, F.size(new).alias(count)))
