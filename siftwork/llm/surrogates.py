"""Private values in texts, replaced by keyed surrogates of the same type and form.

A surrogate is a function of a secret key and the value, so every mention of a value gets the same
replacement wherever it stands, and nothing has to be shuffled to agree on it.  Surnames and given names are
values of their own, so a person named in full and by surname alone stays one person.  A person is found by
a title; other mentions of that person's names in the same text are then replaced as well.  Two values may still be
given one surrogate.  Such collisions are found among the distinct values of the corpus; all but one of
the values try again, and only those exceptions are joined to the documents that mention them.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .work import store

#: A capitalised part of a name, with its hyphens and apostrophes but no closing 's, or an initial before another part.
NAME_WORD = r"\p{Lu}(?:\.(?= \p{Lu})|['’]?\p{L}++(?:-\p{L}++|['’](?!s(?!\p{L}))\p{L}++)*+)"
#: Small words inside names, which stay as they are.
PARTICLES = r"(?:(?:van|von|zu|de|der|den|di|da|du|del|la|le) )*"
#: What counts as private: kind and pattern.  Each pattern can start only at an edge, so long runs are read once.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7})(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{3}\)|\d{3}(?=[.-]))[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)",
    "access": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)|(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}(?!\w)",
    "secret": r"(?<![A-Za-z0-9])(?i:password|passwd|pwd|token|secret|api_?key)\s?[=:]\s?[\"']?[^\s\"']{6,}",
    "name": r"(?<!\w)(?:Mrs?|Ms|Miss|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\b\.? "
    + rf"{PARTICLES}{NAME_WORD}(?: {PARTICLES}{NAME_WORD}){{0,3}}",
}
#: Given names that stand in for others, by script and gender.
GIVEN = {
    ("latin", "f"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nina", "Sofia"],
    ("latin", "m"): ["Adam", "David", "Jonas", "Karl", "Lucas", "Martin", "Paul", "Thomas"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Сергей"],
}
#: Titles of women; every other title of the pattern is a man's.
WOMEN = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"]

_ANY = "|".join(f"(?:{p})" if "\\1" not in p else "(?:" + p.replace("\\1", "\\k<gap>").replace("([ -])", "(?<gap>[ -])") + ")" for p in PATTERNS.values())


def kind_of(value: Column) -> Column:
    """The kind of a value found by the patterns."""
    kind = F.lit("phone")
    for name in ("name", "social", "card", "iban", "ip", "access", "secret", "email"):
        kind = F.when(value.rlike(rf"^(?:{PATTERNS[name]})$"), F.lit(name)).otherwise(kind)
    return kind


def _characters(value: Column, seed: Column, digit_from: int = 0) -> Column:
    """Every letter and digit drawn anew within its own class; all else stays, and a hexadecimal string stays one."""
    small = F.when(value.rlike("^[0-9a-f]{8,}[\"']?$"), F.lit("abcdef")).otherwise(F.lit("abcdefghijklmnopqrstuvwxyz"))

    def drawn(c: Column, i: Column) -> Column:
        def pick(alphabet: str | Column) -> Column:
            letters = F.lit(alphabet)
            return F.substring(letters, (F.pmod(F.xxhash64(seed, i), F.length(letters)) + 1).cast("int"), F.lit(1))

        return (
            F.when(c.rlike("[0-9]"), pick("0123456789"[digit_from:]))
            .when(c.rlike("[a-z]"), pick(small))
            .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .when(c.rlike(r"\p{IsCyrillic}") & (c == F.upper(c)), pick("АБВГДЕЖЗИКЛМНОПРСТ"))
            .when(c.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрст"))
            .when(c.rlike(r"\p{L}"), pick("aeiou"))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), drawn), "")


def _card(value: Column, seed: Column) -> Column:
    """A number of the same length and grouping that keeps the first digit and passes the check-digit test."""
    drawn = F.concat(F.substring(value, 1, 1), _characters(F.substring(value, 2, 40), seed))
    body = F.substring(drawn, F.lit(1), F.length(drawn) - 1)
    digits = F.filter(F.split(F.reverse(body), ""), lambda c: c.rlike("[0-9]"))
    doubled = F.transform(digits, lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0))
    return F.concat(body, F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def _is_name(value: Column) -> Column:
    return value.rlike(rf"^(?:{PATTERNS['name']})$")


def name_parts(value: Column) -> Column:
    """The words of a name after its title, each after a word that says what it is.

    That is ``surname`` for the last one, ``f`` or ``m`` for given names, ``initial``, or ``small`` for a word that stays.
    """
    parts = F.split(value, " ")
    gender = F.when(F.rtrim(F.regexp_replace(F.element_at(parts, 1), r"\.", "")).isin(WOMEN), "f").otherwise("m")

    def kind(part: Column, i: Column) -> Column:
        return F.when(i == F.size(parts) - 2, "surname").when(part.rlike(r"^\p{Ll}"), "small").when(part.endswith("."), "initial").otherwise(gender)

    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), lambda p, i: F.concat(kind(p, i), F.lit(" "), p))


def _initial(value: Column, key: str) -> Column:
    """Latin and Cyrillic capitals moved on by a keyed number of letters, so different initials stay different."""
    for letters in (string.ascii_uppercase, "".join(map(chr, range(ord("А"), ord("Я") + 1)))):
        by = 1 + zlib.crc32(key.encode()) % (len(letters) - 1)
        value = F.translate(value, letters, letters[by:] + letters[:by])
    return value


def _name_part(part: Column, attempt: Column, seed: Column, key: str) -> Column:
    """A new surname, or a given name of the same gender and script; later attempts give double names."""
    kind, own = F.substring_index(part, " ", 1), F.substring_index(part, " ", -1)
    script = F.when(own.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    made = _characters(F.concat(own, F.repeat(F.lit("x"), attempt)), seed)
    for (s, g), names in GIVEN.items():
        choices = F.transform(F.sequence(F.lit(0), attempt), lambda i: F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.xxhash64(seed, i), F.lit(len(names))) + 1).cast("int")))
        made = F.when((script == s) & (kind == g), F.array_join(choices, "-")).otherwise(made)
    made = F.when(kind == "small", own).when(kind == "initial", _initial(own, key)).otherwise(made)
    return F.concat(kind, F.lit(" "), made)


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The replacement of ``value``, which may be one of ``name_parts`` but no whole name; a higher ``attempt`` gives another one, longer where the form allows it."""
    kind = kind_of(value)
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), value, attempt.cast("string")), 256)
    more = F.repeat(F.lit("x"), attempt)
    local, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    octets = F.transform(F.split(value, r"\."), lambda c, i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string"))
    label = F.regexp_extract(value, r"^([A-Za-z_]+\s?[=:]\s?[\"']?)", 1)
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=\D))?", 0)
    return (
        F.when(value.rlike("^(?:surname|initial|small|[fm]) "), _name_part(value, attempt, seed, key))
        .when(kind == "email", F.concat(_characters(F.concat(local, more), seed), F.lit("@"), _characters(F.regexp_extract(host, r"^(.*)\.", 1), F.sha2(F.concat_ws("\x1f", F.lit(key), host), 256)), F.lit("."), F.substring_index(host, ".", -1)))
        .when(kind == "ip", F.array_join(octets, "."))
        .when(kind == "card", _card(value, seed))
        .when(kind == "access", F.concat(F.substring(value, 1, 4), _characters(F.substring(value, F.lit(5), F.length(value)), seed)))
        .when(kind == "secret", F.concat(label, _characters(F.concat(F.substring(value, F.length(label) + 1, F.length(value)), more), seed)))
        .when(kind == "phone", F.concat(country, _characters(F.substring(value, F.length(country) + 1, F.length(value)), seed, digit_from=2)))
        .otherwise(_characters(value, seed))
    )


def found_values(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))


def settle(values: DataFrame, make: Callable[[Column, Column], Column]) -> DataFrame:
    """(value, attempt) for the distinct ``value`` rows whose first surrogate was already another value's.

    Ends when all surrogates differ: of the values that share one, the smallest keeps it and the others try again.
    """
    state = store(values.withColumn("attempt", F.lit(0)), "private-values")
    while True:
        made = state.withColumn("made", make(F.col("value"), F.col("attempt")))
        shared = store(made.groupBy("made").agg(F.count("*").alias("n"), F.min(F.struct("attempt", "value")).alias("first")).where("n > 1"), "private-collisions")
        if shared.isEmpty():
            return state.where("attempt > 0")
        again = F.coalesce(F.struct("attempt", "value") != F.col("first"), F.lit(False)).cast("int")
        state = store(made.join(shared, "made", "left").select("value", (F.col("attempt") + again).alias("attempt")), "private-values")


def replace_private(docs: DataFrame, key: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with every private value in ``text`` replaced, and ``private_kinds``, the kinds replaced in order.

    Different values never share a surrogate, and one value has the same surrogate throughout.  Texts
    without private values, null and empty texts stay as they are, with no kinds.
    """
    row = F.xxhash64(F.col(doc_id), F.col(text))
    mentions = store(
        docs.select(row.alias("row"), F.explode(F.array_distinct(found_values(F.col(text)))).alias("value")), "private-mentions")
    mentions = mentions.select("row", F.explode(F.when(_is_name(F.col("value")), name_parts(F.col("value"))).otherwise(F.array("value"))).alias("value"))
    exceptions = settle(mentions.select("value").distinct(), lambda v, n: surrogate(v, n, key))
    # one small row for each document that mentions an exception
    retries = store(
        mentions.join(exceptions, "value").distinct().groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias("retries_")),
        "private-retries")

    def settled(value: Column) -> Column:
        return surrogate(value, F.coalesce(F.element_at(F.col("retries_"), value), F.lit(0)), key)

    def last_word(part: Column) -> Column:
        return F.substring_index(part, " ", -1)

    def renamed(name: Column) -> Column:
        return F.concat_ws(" ", F.substring_index(name, " ", 1), F.transform(name_parts(name), lambda p: last_word(settled(p))))

    def mentions_replaced(part: Column) -> Column:
        """Text between the values, with the names of people who have a title elsewhere in the document replaced."""
        word = rf"(?<![\p{{L}}'’-]){NAME_WORD}"
        new = F.transform(F.regexp_extract_all(part, F.lit(word), F.lit(0)), lambda w: F.coalesce(F.get("people_.new", (F.array_position("people_.old", w) - 1).cast("int")), w))
        return F.array_join(F.zip_with(F.split(part, word, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    named = F.array_distinct(F.flatten(F.transform(F.filter("values_", _is_name), name_parts)))
    people = F.transform(F.array(F.filter(named, lambda p: p.rlike("^(?:surname|[fm]) "))), lambda own: F.struct(
        F.transform(own, last_word).alias("old"), F.transform(own, lambda p: last_word(settled(p))).alias("new")))
    values = F.transform(F.col("values_"), lambda v: F.when(_is_name(v), renamed(v)).otherwise(settled(v)))
    between = F.split(F.col(text), _ANY, -1)
    between = F.when(F.size("people_.old") > 0, F.transform(between, mentions_replaced)).otherwise(between)
    rewritten = F.array_join(F.zip_with(between, values, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return (
        docs.withColumn("values_", found_values(F.col(text)))
        .join(retries.withColumnRenamed("row", "row_"), row == F.col("row_"), "left")
        # generating the people keeps the optimizer from deriving them again for each word
        .select("*", F.explode_outer(people).alias("people_"))
        .withColumn("private_kinds", F.coalesce(F.transform("values_", kind_of), F.array().cast("array<string>")))
        .withColumn(text, F.when(F.size("values_") > 0, rewritten).otherwise(F.col(text)))
        .drop("values_", "row_", "retries_", "people_")
    )
