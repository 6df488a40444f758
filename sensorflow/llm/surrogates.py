"""Replacing personal data with surrogates of the same kind.

E-mail and network addresses, phone, card, account and social security numbers, access keys and
names after a form of address are found by one pattern; the words of such a name are then found
everywhere else in the same text. Each distinct entity gets a surrogate that
a keyed hash derives: the same format, and for names the same gender and script. Surrogates that
collide with each other or with a real entity are drawn again, so different entities stay
different, and every mention of one entity gets the same surrogate.

Everything is expressed with built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import written

#: Letters of scripts that put no spaces between words (Thai to Khmer, kana, Han): there, an address ends where the script changes.
_UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
_SPACED = rf"[\x{{80}}-\x{{10FFFF}}&&[\p{{L}}\p{{M}}\p{{N}}]&&[^{_UNSPACED}]]"
_LOCAL = rf"(?<![\w.%+\-{_SPACED}])[\w.%+\-{_SPACED}]++|(?=[^\x00-\x7F])(?<![{_UNSPACED}])[{_UNSPACED}0-9_.%+-]++"
_LABEL = rf"(?:[A-Za-z0-9\-{_SPACED}]+|[{_UNSPACED}0-9-]+)"
#: Card numbers without separators or in their usual groups; other numbers may follow at once.
_CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?![ -]?\d))?|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13})(?!\d)"
#: Card numbers in any other groups, with one kind of separator and no number beside them.
_ODD_CARD = r"(?=\d(?:[ -]?\d){12,18}(?![ -]?\d))\d{2,7}(?<gap>[ -])\d{2,7}(?:\k<gap>\d{2,7})*+(?![ -]?\d)"
#: Kinds of entities by their pattern; the first that matches at a place counts. Most begin with a
#: look at the next character, which rules out nearly every place at little cost.
PATTERNS = {
    "email": rf"(?:{_LOCAL})@{_LABEL}(?:\.{_LABEL})+",
    "secret": r"(?=[0-9A-Fa-f])(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    "account": r"(?=[A-Z])(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "address": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": rf"(?=\d)(?<![\d+])(?<!(?<!\d)-)(?:{_CARD}|{_ODD_CARD})",
    "phone": r"(?=[+(])(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}?(?=(?:[ -]" + _CARD + r"){1,9}(?![ -]?\d{4}))|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)|(?=\d)(?<![\d-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])",
    "social": r"(?=\d)(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
#: Forms of address by the gender that they tell.
TITLES = {"m": ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин"], "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]}
#: A name's word with its inner apostrophes, but without an 's at its end.
_WORD = r"\p{Lu}(?:\p{L}+(?:['’]\p{L}{2,})*|(?:['’]\p{L}{2,})+)"
_NAME = r"(?=\p{Lu})(?<!\p{L})(?:" + "|".join(t for own in TITLES.values() for t in own) + rf")\.? {_WORD}(?:[ -]{_WORD}){{0,2}}"
PATTERN = "|".join([*PATTERNS.values(), _NAME])
_TITLED = "^(?:" + "|".join(t for own in TITLES.values() for t in own) + r")\.? "
_CYRILLIC = "абвгдежзийклмнопрстуфхцчшщъыьэюя"

#: Parts that surrogate names are put together from, by script.
SYLLABLES = {
    "latin": ["ba", "be", "da", "do", "fa", "ga", "ha", "jo", "ka", "le", "li", "ma", "mi", "no", "ra", "ro"],
    "cyrillic": ["ба", "ве", "га", "да", "жа", "за", "ка", "ле", "ли", "ма", "ми", "но", "ра", "ро", "са", "та"],
}
ENDINGS = {
    ("latin", "m", "given"): "n", ("latin", "f", "given"): "na", ("latin", "m", "family"): "sen",
    ("cyrillic", "m", "given"): "н", ("cyrillic", "f", "given"): "на", ("cyrillic", "m", "family"): "ров", ("cyrillic", "f", "family"): "рова",
}
_MAX_ROUNDS = 200


def _matches(text: Column) -> Column:
    """Whether ``PATTERN`` matches somewhere in ``text``.

    The kinds are looked for one by one, which takes far less time than all at every place, and only
    in texts with a character that they can't do without.
    """
    numbers = reduce(Column.__or__, [text.rlike(PATTERNS[kind]) for kind in ("account", "address", "card", "phone", "social")])
    found = (text.contains("@") & text.rlike(PATTERNS["email"])) | (text.rlike("[0-9]") & numbers) | text.rlike(PATTERNS["secret"]) | text.rlike(_NAME)
    return F.coalesce(found, F.lit(False))


def _names(text: Column) -> Column:
    """The distinct words of the names that follow a form of address in ``text``."""
    words = F.transform(F.regexp_extract_all(text, F.lit(_NAME), F.lit(0)), lambda n: F.split(F.regexp_replace(n, _TITLED, ""), "[ -]"))
    return F.array_distinct(F.flatten(words))


def _pattern(names: Column) -> Column:
    """The pattern for one text: every kind of entity, and the words of the text's own names."""
    own = F.concat(F.lit(PATTERN + r"|(?=\p{Lu})(?<![\p{L}\p{M}])(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{M}])"))
    return F.when(F.size(names) > 0, own).otherwise(F.lit(PATTERN))


def _kind(value: Column) -> Column:
    """The kind of a found entity; whatever no pattern matches in full is a name."""
    return F.coalesce(*[F.when(value.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()], F.lit("name"))


def _parts(value: Column, kind: Column) -> Column:
    """``(kind, text)`` of what is replaced on its own: each word of a name, else the whole entity.

    A name's kind also tells script, gender and whether it is a given or a family name, but Latin
    family names are the same for everyone. The title has no kind and stays. A name without a title
    is a later mention, of kind ``name``.
    """
    words = F.split(value, r"(?<=[ -])")
    female = value.rlike("^(?:" + "|".join(TITLES["f"]) + r")\.? ")

    def word(text: Column, i: Column) -> Column:
        script = F.when(text.rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin")
        role = F.when(i == F.size(words) - 1, "family").otherwise("given")
        own = F.concat_ws("/", F.lit("name"), script, F.when(female & ~((script == "latin") & (role == "family")), "f").otherwise("m"), role)
        return F.struct(F.when(i > 0, own).alias("kind"), text.alias("text"))

    return F.when((kind == "name") & value.rlike(_TITLED), F.transform(words, word)).otherwise(F.array(F.struct(kind.alias("kind"), value.alias("text"))))


def _plain(kind: Column, text: Column) -> Column:
    """One spelling of an entity: lower case, and no separators where they carry no meaning."""
    return F.lower(F.when(kind.isin("email", "address"), text).otherwise(F.regexp_replace(text, r"[^\p{L}\p{N}]", "")))


def _luhn(digits: Column) -> Column:
    """Checksum of a card number; valid numbers give 0."""
    def one(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * 2
        return F.when(i % 2 == 1, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(c.cast("int"))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), one), F.lit(0), lambda a, b: a + b) % 10


def _surrogate(kind: Column, plain: Column, attempt: Column, key: str) -> Column:
    """A keyed surrogate for an entity in its plain spelling; another one for each attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, plain, attempt.cast("string")), 512)
    number = lambda i: F.conv(F.substring(digest, F.pmod(i * 3, F.lit(120)) + F.lit(1), F.lit(4)), 16, 10).cast("int")
    characters = F.split(plain, "")

    def same_class(keep: int = 0):
        def one(c: Column, i: Column) -> Column:
            cyrillic = F.substring(F.lit(_CYRILLIC), F.pmod(number(i), F.lit(32)) + F.lit(1), F.lit(1))
            other = F.when(c.rlike(r"\p{N}"), F.pmod(number(i), F.lit(10)).cast("string")).when(c.rlike(r"\p{IsCyrillic}"), cyrillic).when(c.rlike(r"[\p{L}\p{M}]"), F.char(F.pmod(number(i), F.lit(26)) + 97)).otherwise(c)
            return F.when(i < keep, c).otherwise(other)
        return one

    def octet(c: Column, i: Column) -> Column:
        low = F.when(attempt > 8, 0).when(F.length(c) == 1, 1).when(F.length(c) == 2, 10).otherwise(100)
        high = F.when(attempt > 8, 255).when(F.length(c) == 1, 9).when(F.length(c) == 2, 99).otherwise(255)
        return (low + F.pmod(number(i), high - low + 1)).cast("string")

    card = F.array_join(F.transform(characters, same_class()), "")
    # The last digit but one is never doubled away: shifting the last digit sets any checksum.
    last = F.pmod(F.right(card, F.lit(1)).cast("int") + _luhn(plain) - _luhn(card), F.lit(10)).cast("string")
    local = F.array_join(F.transform(F.split(F.substring_index(plain, "@", 1), ""), same_class()), "")
    names = []
    for (script, gender, role), ending in ENDINGS.items():
        syllables = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        count = F.lit(2) + F.floor(attempt / 4).cast("int")
        stem = F.transform(F.sequence(F.lit(0), count), lambda i: F.get(syllables, F.pmod(number(i), F.lit(16))))
        names.append(F.when(kind == f"name/{script}/{gender}/{role}", F.concat(F.array_join(stem, ""), F.lit(ending))))
    return F.coalesce(
        F.when(kind == "email", F.concat(local, F.lit("@mail"), number(F.lit(39)).cast("string"), F.lit(".example.org"))),
        F.when(kind == "secret", F.substring(F.concat(digest, F.reverse(digest)), F.lit(1), F.length(plain))),
        F.when(kind == "address", F.array_join(F.transform(F.split(plain, r"\."), octet), ".")),
        F.when(kind == "card", F.concat(F.substring(card, F.lit(1), F.length(card) - 1), last)),
        F.when(kind == "account", F.array_join(F.transform(characters, same_class(2)), "")),
        *names, F.array_join(F.transform(characters, same_class()), ""))


def _laid_out(kind: Column, text: Column, surrogate: Column) -> Column:
    """A surrogate in the spelling of the mention: its separators and its case."""
    before = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i), "[^0-9A-Za-z]", ""))
    spread = F.array_join(F.transform(
        F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9A-Za-z]"), F.substring(surrogate, before(i) + 1, F.lit(1))).otherwise(c)), "")
    separator = F.regexp_extract(text, "[ -]$", 0)
    upper = (F.upper(text) == text) & (F.lower(text) != text)
    named = F.concat(F.when(upper & (F.length(text) > 1), F.upper(surrogate)).otherwise(F.initcap(surrogate)), separator)
    return (F.when(kind.isNull(), text).when(kind.startswith("name"), named).when(kind.isin("email", "address"), surrogate)
            .when(upper, F.upper(spread)).otherwise(spread))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct ``(kind, plain)``, none of them used twice or itself an entity."""
    open_rows = written(entities.withColumn("attempt", F.lit(0)), "surrogates-0")
    real = open_rows.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("taken"))
    settled: list[DataFrame] = []
    for number in range(1, _MAX_ROUNDS):
        drawn = open_rows.withColumn("surrogate", _surrogate(F.col("kind"), F.col("plain"), F.col("attempt"), key))
        taken = reduce(DataFrame.unionByName, [real, *[s.select("kind", "surrogate", F.lit(True).alias("taken")) for s in settled]]).distinct()
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("plain")) == 1
        drawn = written(drawn.withColumn("first", first).join(taken, ["kind", "surrogate"], "left").withColumn("good", F.col("first") & F.col("taken").isNull()), f"surrogates-{number}")
        settled.append(drawn.where("good").select("kind", "plain", "surrogate"))
        open_rows = drawn.where("not good").select("kind", "plain", (F.col("attempt") + 1).alias("attempt"))
        if open_rows.isEmpty():
            return reduce(DataFrame.unionByName, settled)
    raise ValueError("some kind of entity has more members than its format has surrogates")


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in their ``text`` replaced; all rows and other columns stay.

    The same ``key`` gives the same surrogates, but for entities whose surrogates collide. A null or
    empty text stays as it is, and repeated rows are changed alike.
    """
    text = F.col("text").cast("string")
    # Texts with personal data are few; only they are written, joined and put together again. Their
    # row numbers are written with them: numbers drawn at each reading depend on how files are split.
    found = written(docs.where(_matches(text)).select(F.monotonically_increasing_id().alias("row"), _names(text).alias("names"), F.struct("*").alias("doc")), "personal")
    mentions = found.select("row", F.posexplode(F.regexp_extract_all("doc.text", _pattern(F.col("names")), F.lit(0))).alias("place", "value"))
    parts = mentions.select("row", "place", F.posexplode(_parts(F.col("value"), _kind(F.col("value")))).alias("part", "own"))
    parts = written(parts.select("row", "place", "part", "own.kind", "own.text", _plain(F.col("own.kind"), F.col("own.text")).alias("plain")), "mentions")
    titled = parts.where(F.col("kind").startswith("name/")).groupBy("row", "plain").agg(F.min("kind").alias("full"))
    parts = parts.where("kind is distinct from 'name'").unionByName(
        parts.where("kind = 'name'").join(titled, ["row", "plain"]).withColumn("kind", F.col("full")).drop("full"))
    surrogates = assign_surrogates(parts.where("kind is not null").select("kind", "plain").distinct(), key)
    replaced = parts.join(surrogates, ["kind", "plain"], "left").select(
        "row", F.struct("place", "part", _laid_out(F.col("kind"), F.col("text"), F.col("surrogate")).alias("text")).alias("part"))
    by_row = replaced.groupBy("row").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    between = F.split("doc.text", _pattern(F.col("names")), -1)
    joined = F.transform(between, lambda s, i: F.concat(s, F.array_join(F.transform(F.filter("parts", lambda p: p["place"] == i), lambda p: p["text"]), "")))
    changed = found.join(by_row, "row").select(
        *[F.array_join(joined, "").alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
    return docs.where(~_matches(text)).unionByName(changed)
