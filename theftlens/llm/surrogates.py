"""Replacement of personal data by surrogates of the same kind and format.

E-mail addresses, IP addresses, phone and card numbers and names after a form of address are
found by one regular expression.  A person named once with a form of address is then found
everywhere in that document by full name or surname.  Every distinct value gets one surrogate
from a keyed hash, so mentions of the same person stay together across documents, as do an address
in other case and a number in another grouping.  Every word of a name has its own surrogate, from
which full names are put together.  Surrogates that two values share, or
that are themselves a value in the corpus, are made again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from theftlens.session import shared_dir

# Forms of address; all but the last list show a person's gender.
FEMALE = ["Mrs", "Ms", "Miss", "Madam", "Madame", "Frau", "Señora", "Госпожа", "Κυρία"]
MALE = ["Mr", "Sir", "Monsieur", "Herr", "Señor", "Господин", "Κύριος"]
NEUTRAL = ["Dr", "Doctor", "Prof", "Professor", "Judge", "Captain", "Officer", "Detective", "Доктор"]
_TITLES = [*FEMALE, *MALE, *NEUTRAL]
_TITLE = "(?:" + "|".join(_TITLES) + r")\.?"
_NAME = r"\p{Lu}(?:['’-]?\p{L})+"

_LOCAL = "A-Za-z0-9._%+-"
_CAPITALS = "".join(sorted({title[0] for title in _TITLES}))

# The looks ahead and behind at the start of each part let the search leave most positions at once.
_EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_OTHERS = "|".join([
    r"(?=[\d+(])(?:" + "|".join([
        r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
        r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
        r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
        r"(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)",
    ]) + ")",
    rf"(?=[{_CAPITALS}])(?<!\p{{L}}){_TITLE} {_NAME}(?: {_NAME})?",
])
PATTERN = f"{_EMAIL}|{_OTHERS}"

# Syllables of surrogate names by script; a name ends with one that fits the gender.
SYLLABLES = {
    "Latin": ("ba be da do fa ga ka la le li lo ma me mi na ne no ra ri ro sa so ta ti va vi", "na la ra", "n l r"),
    "Cyrillic": ("ба бе да до га ка ла ле ли ло ма ме ми на не но ра ри ро са со та ти ва ви", "на ла ра", "н л р"),
    "Greek": ("βα βε δα δο γα κα λα λε λι λο μα με μι να νε νο ρα ρι ρο σα σο τα τι βα βι", "να λα ρα", "νος λος ρος"),
}

# Attempts that keep a value's length; each later one adds a character, so that a free surrogate is found.
_SAME_LENGTH = 5


def personal_data(text: Column) -> Column:
    """All personal data of a text, in order; the search for e-mail addresses needs an ``@``."""
    return (F.when(text.contains("@"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))
            .otherwise(F.regexp_extract_all(text, F.lit(_OTHERS), F.lit(0))))


def _draw(choices: list[str], *seed: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in choices]),
                        (F.pmod(F.xxhash64(*seed), F.lit(len(choices))) + 1).cast("int"))


def _same_format(value: Column, seed: Column) -> Column:
    """Every digit and letter replaced by another of its kind, signs kept.

    The draw depends on how many digits and letters come before, so other signs change nothing.
    """
    def swap(char: Column, place: Column) -> Column:
        i = F.char_length(F.regexp_replace(F.substr(value, F.lit(1), place), "[^0-9A-Za-z]", ""))
        return (F.when(char.rlike("[0-9]"), _draw(list("0123456789"), seed, i))
                .when(char.rlike("[a-z]"), _draw(list("abcdefghijklmnopqrstuvwxyz"), seed, i))
                .when(char.rlike("[A-Z]"), _draw(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), seed, i)).otherwise(char))
    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _seed(secret: str, attempt: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(secret), attempt, value).cast("binary"), 256)


def surrogate(value: Column, secret: str, attempt: Column) -> Column:
    """The surrogate of an address or number; ``attempt`` gives another one.

    An e-mail address keeps its last domain part, an IP address stays valid, and a number
    keeps its first digit and its grouping.
    """
    plain = F.when(value.contains("@") | value.contains("."), F.lower(value)).otherwise(F.regexp_replace(value, r"\D", ""))
    seed = _seed(secret, attempt, plain)
    longer = F.greatest(attempt - (_SAME_LENGTH - 1), F.lit(0))
    head = F.concat(F.repeat(F.lit("a"), longer), F.regexp_extract(value, r"^(.*)(\.[^.]+)$", 1))
    email = F.concat(_same_format(head, seed), F.regexp_extract(value, r"(\.[^.]+)$", 1))
    address = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)),
                                       lambda i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string")), ".")
    lead = F.regexp_extract(value, r"^(\D*\d)", 1)
    rest = F.concat(F.substr(value, F.char_length(lead) + 1), F.repeat(F.lit("0"), longer))
    return (F.when(value.contains("@"), email).when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), address)
            .otherwise(F.concat(lead, _same_format(rest, seed))))


def surrogate_names(word: Column, secret: str, attempt: Column) -> tuple[Column, Column]:
    """A woman's and a man's surrogate for a word of a name; each ``attempt`` adds a syllable."""
    seed = _seed(secret, attempt, word)

    def made(script: str, gender: int) -> Column:
        middle, *ends = (x.split() for x in SYLLABLES[script])
        stem = F.array_join(F.transform(F.sequence(F.lit(1), attempt + 3), lambda k: _draw(middle, seed, k)), "")
        # The end depends on the stem alone, so different stems give different names.
        return F.initcap(F.concat(stem, _draw(ends[gender], stem)))

    woman, man = (F.when(word.rlike(r"\p{IsCyrillic}"), made("Cyrillic", k))
                  .when(word.rlike(r"\p{IsGreek}"), made("Greek", k)).otherwise(made("Latin", k)) for k in range(2))
    return woman, man


def _without_collisions(values: DataFrame, names: list[str],
                        make: Callable[[Column, Column], tuple[Column, ...]]) -> DataFrame:
    """``value`` and the surrogates ``names`` that ``make`` gives for it and an attempt.

    No two values have the same first surrogate, and no surrogate is a value.
    """
    table = values.select("value", F.lit(0).alias("attempt"))
    while True:
        made = make(F.col("value"), F.col("attempt"))
        table = table.select("value", "attempt", *[x.alias(n) for n, x in zip(names, made)])
        for name in names:
            table = table.join(values.select(F.col("value").alias(name), F.lit(True).alias(f"{name}_real")), name, "left")
        real = F.coalesce(*[F.col(f"{name}_real") for name in names], F.lit(False))
        same = W.partitionBy(names[0]).orderBy("attempt", "value")
        table = table.withColumn("again", real | (F.row_number().over(same) > 1)).checkpoint()
        if table.filter("again").isEmpty():
            return table.select("value", *names)
        table = table.select("value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def surrogate_table(values: DataFrame, secret: str) -> DataFrame:
    """``value`` and ``surrogate`` for a table of distinct values; no surrogate occurs twice or is a value.

    A person keeps the form of address, and a word of a name has the same surrogate in all
    names with it, so "Ms Ann Lee" and "Ms Lee" stay one person.
    """
    shared_dir(values.sparkSession)
    person = ~F.col("value").contains("@") & ~F.col("value").rlike(r"^[+(\d]")
    others = _without_collisions(values.filter(~person), ["surrogate"], lambda v, n: (surrogate(v, secret, n),))
    parts = F.split("value", "[ -]")
    named = values.filter(person).select("value", F.posexplode(parts).alias("at", "part")).filter("at > 0")
    named = named.withColumn("word", F.initcap(F.lower("part")))
    words = _without_collisions(named.select(F.col("word").alias("value")).distinct(), ["woman", "man"],
                                lambda v, n: surrogate_names(v, secret, n))
    female = F.regexp_replace(F.split("value", " ")[0], r"\.", "").isin(FEMALE)
    new = F.when(female, F.col("woman")).otherwise(F.col("man"))
    new = F.when((F.upper("part") == F.col("part")) & (F.char_length("part") > 1), F.upper(new)).otherwise(new)
    signs = F.regexp_extract_all("value", F.lit("[ -]"), F.lit(0))
    people = (named.join(words.withColumnRenamed("value", "word"), "word").groupBy("value")
              .agg(F.sort_array(F.collect_list(F.struct("at", new.alias("new")))).alias("names"))
              .select("value", F.concat(parts[0], F.array_join(
                  F.zip_with(signs, "names", lambda sign, name: F.concat(sign, name["new"])), "")).alias("surrogate")))
    return others.unionByName(people)


def _known_names(given: Column) -> Column:
    """Full names and surnames of the people among a document's values, longest first, with surrogates."""
    people = F.filter(F.map_entries(given), lambda e: e["key"].rlike(f"^{_TITLE} "))

    def both(entry: Column) -> Column:
        old, new = (F.regexp_replace(entry[part], f"^{_TITLE} ", "") for part in ("key", "value"))
        return F.array(*[F.struct((-F.char_length(x)).alias("order"), x.alias("old"), y.alias("new")) for x, y in
                         ((old, new), (F.substring_index(old, " ", -1), F.substring_index(new, " ", -1)))])

    return F.array_sort(F.array_distinct(F.flatten(F.transform(people, both))))


def replace_personal_data(docs: DataFrame, secret: str, *, key: str = "doc_id", text: str = "text",
                          count: str = "n_replaced") -> DataFrame:
    """The documents with surrogates in place of personal data, and their number as ``count``.

    Texts without personal data stay as they are, null ones null; repeated rows are treated alike;
    a column named like ``count`` is replaced.  People are only found where the document names
    them with a form of address at least once.
    """
    docs = docs.drop(count)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    body = F.col(f"_row.`{text}`")
    # The outer form keeps Spark from searching every text once more to leave out empty lists.
    found = (rows.select(F.col(f"_row.`{key}`").alias("k"), F.xxhash64(body).alias("h"),
                         F.explode_outer(F.array_distinct(personal_data(body))).alias("value"))
             .filter("value is not null").distinct().checkpoint())
    table = surrogate_table(found.select("value").distinct(), secret)
    given = (found.join(table, "value").groupBy("k", "h")
             .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("given"))
             .withColumn("names", _known_names(F.col("given"))))
    joined = rows.join(given, F.col(f"_row.`{key}`").eqNullSafe(F.col("k")) & (F.xxhash64(body) == F.col("h")), "left")

    def replaced(whole: Column, pattern: Column, old: Column, new: Callable[[Column], Column]) -> Column:
        pieces = F.zip_with(F.split(whole, pattern, -1), F.concat(F.transform(old, new), F.array(F.lit(""))),
                            lambda a, b: F.concat(a, b))
        return F.array_join(pieces, "")

    values = personal_data(body)
    first = F.when(F.col("given").isNotNull(), replaced(body, F.lit(PATTERN), values, lambda v: F.element_at("given", v)))
    own = joined.select("_row", "names", first.alias("first"), F.when(F.col("given").isNotNull(), F.size(values)).alias("n"))
    # The people named above, where they stand without a form of address.
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.transform("names", lambda x: x["old"]), "|"),
                       F.lit(r")(?!\p{L})"))
    bare = F.regexp_extract_all("first", pattern, F.lit(0))
    second = replaced(F.col("first"), pattern, bare, lambda v: F.filter("names", lambda x: x["old"] == v)[0]["new"])
    some = F.size("names") > 0
    whole = F.when(some, second).otherwise(F.coalesce("first", body))
    out = [whole.alias(c) if c == text else F.col(f"_row.`{c}`").alias(c) for c in docs.columns]
    number = F.coalesce("n", F.lit(0)) + F.when(some, F.size(bare)).otherwise(0)
    return own.select(*out, number.cast("long").alias(count))
