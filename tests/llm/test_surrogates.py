"""Surrogates keep format, gender and script, tell entities apart and follow every mention."""

import re
import time

from pyspark.sql import functions as F

from sensorflow.llm.surrogates import PATTERN, _luhn, _matches, assign_surrogates, pseudonymize

# Personal data made up for the test.
TEXT = ("Mr. John Smith (j.smith+1@corp.example.com) met Mrs. Smith and Frau Anna Maria Weber. Call +1 (017) 555-7713 or +10175557713, "
        "host 12.84.156.7. Card 4111 1111 1111 1111, token = \"9C8B45435718DCC700C184A7E303CDC64C6A8F7F\"; Господин Иванов. SSN 078-05-1120, DE89 3704 0044 0532 0130 00.")


def changed(spark, *texts, key="k"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, row string")
    rows = pseudonymize(docs, key)
    assert rows.columns == docs.columns
    return [r.text for r in sorted(rows.collect())]


def test_every_kind_keeps_its_form(spark):
    first, second = changed(spark, TEXT, "J.Smith+1@corp.example.com and 4111-1111-1111-1111")
    for secret in ("John", "Smith", "smith", "Weber", "Anna", "7713", "12.84", "4111", "9C8B", "Иванов", "1120", "3704"):
        assert secret not in first + second
    form = (r"Mr\. [A-Z][a-z]+n ([A-Z][a-z]+sen) \(\S+@mail\d+\.example\.org\) met Mrs\. [A-Z][a-z]+sen and Frau [A-Z][a-z]+na [A-Z][a-z]+na [A-Z][a-z]+sen\. "
            r"Call \+(\d) \((\d{3})\) (\d{3})-(\d{4}) or \+(\d{11}), host \d\d\.\d\d\.\d{3}\.\d\. Card (\d{4} \d{4} \d{4} \d{4}), "
            r"token = \"[0-9A-F]{40}\"; Господин [А-Я][а-я]+ров\. SSN \d{3}-\d\d-\d{4}, DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d\.")
    match = re.fullmatch(form, first)
    assert match, first
    assert "".join(match.group(2, 3, 4, 5)) == match[6]
    assert match[7].replace(" ", "-") == second.split(" and ")[1]
    assert re.search(r"\((\S+@\S+)\)", first)[1] == second.split(" and ")[0]
    assert spark.range(1).select(_luhn(F.lit(match[7].replace(" ", "")))).first()[0] == 0


def test_neighbours_are_told_apart(spark):
    # Card and phone numbers made up for the test.
    one, two, amex = "7536784127813050", "4845168114407329", "3782 822463 10005"
    spaced = " ".join(one[i : i + 4] for i in range(0, 16, 4))
    texts = [one, two, f"{one} {two}", f"{one}-{two}", f"{spaced} {spaced} {two}", f"12 {one} 34", f"{amex} {amex}", f"+1 017 555 7713 {spaced}", f"{spaced} 017-555-7713", "75367 84127 81305 0012", "2024-01-02 2024-01-03"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r.text for r in pseudonymize(docs, "k").orderBy("id").collect()]
    a, b = got[:2]
    grouped = " ".join(a[i : i + 4] for i in range(0, 16, 4))
    assert not {a, b} & {one, two}
    assert got[2:6] == [f"{a} {b}", f"{a}-{b}", f"{grouped} {grouped} {b}", f"12 {a} 34"]
    assert amex not in got[6] and got[6][:17] == got[6][18:]
    assert got[7].endswith(f" {grouped}") and "7713" not in got[7] and got[8].startswith(f"{grouped} ") and "7713" not in got[8]
    assert got[9] != texts[9] and got[10] == texts[10]


def test_addresses_in_any_script(spark):
    # Addresses made up for the test.
    texts = ["an info@müller.de.", "rené.müller@firma.de, иван@почта.рф", "写信给li.wei@firma.cn谢谢", "用户@例子.广告", "rene\u0301@firma.de"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r.text for r in pseudonymize(docs, "k").orderBy("id").collect()]
    mail = r"[a-z.]+@mail\d+\.example\.org"
    for form, text in zip([rf"an {mail}\.", rf"{mail}, [а-я]{{4}}@mail\d+\.example\.org", rf"写信给{mail}谢谢", mail, mail], got):
        assert re.fullmatch(form, text), text


def test_clean_odd_and_repeated_texts(spark):
    texts = ["", None, "No. 12 of 2024-01-02, 3.14 and x@y", "10.0.0.1", "10.0.0.1", "10.0.0.1 " * 500]
    rows = {i: r for i, r in enumerate(pseudonymize(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), "k").orderBy("id").collect())}
    assert [rows[i].text for i in range(3)] == texts[:3]
    assert rows[3].text == rows[4].text != "10.0.0.1" and rows[5].text == (rows[3].text + " ") * 500
    assert pseudonymize(spark.createDataFrame([], "text string"), "k").count() == 0


def test_collisions_are_drawn_again(spark):
    entities = spark.range(60).select(F.lit("address").alias("kind"), F.concat(F.lit("1.1."), F.floor(F.col("id") / 9) + 1, F.lit("."), F.col("id") % 9 + 1).alias("plain"))
    tight = entities.unionByName(spark.range(95).select(F.lit("social").alias("kind"), F.format_string("%02d", "id").alias("plain")).limit(40))
    rows = assign_surrogates(tight, "k").collect()
    assert len({(r.kind, r.surrogate) for r in rows}) == len(rows) == 100
    assert not {(r.kind, r.surrogate) for r in rows} & {(r.kind, r.plain) for r in rows}


def test_another_key_gives_other_surrogates(spark):
    assert changed(spark, "10.20.30.40", key="a") != changed(spark, "10.20.30.40", key="b")


def test_later_mentions_follow_their_name(spark):
    # Names made up for the test.
    text, other = changed(spark, "Mr. John Smith came. John Smith left, and Smith's son rang Smithson. Mrs. Smith-Roe knew Smith.", "Smith and John stay.")
    form = r"Mr\. (\w+n) (\w+sen) came\. (\w+) (\w+) left, and (\w+)'s son rang Smithson\. Mrs\. (\w+)-(\w+sen) knew (\w+)\."
    match = re.fullmatch(form, text)
    assert match and "John" not in text and "Roe" not in text and "Smith " not in text, text
    assert match[3] == match[1] and match[4] == match[5]
    assert other == "Smith and John stay."
    husband, wife = re.fullmatch(r"Mr\. (\w+)'s and Mrs\. (\w+)", changed(spark, "Mr. Smith's and Mrs. Smith")[0]).groups()
    assert husband == wife != "Smith"


def test_a_change_of_cores_between_two_readings(spark, tmp_path):
    """Written files are split by the number of cores at each reading; rows must still find their own surrogates."""
    key = "spark.sql.files.minPartitionNum"
    docs = spark.range(3000).select(F.concat(F.lit("host 10.1."), F.floor(F.col("id") / 250), F.lit("."), F.col("id") % 250).alias("text"), "id")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        spark.conf.set(key, "1")
        rows = pseudonymize(docs, "k")
        expected = sorted(map(tuple, rows.collect()))
        spark.conf.set(key, "13")
        assert sorted(map(tuple, pseudonymize(docs, "k").collect())) == expected
        rows = pseudonymize(docs, "k")
        spark.conf.set(key, "3")
        assert sorted(map(tuple, rows.collect())) == expected
    finally:
        spark.conf.unset(key)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(expected) == 3000


def test_texts_without_personal_data_are_ruled_out_fast(spark):
    docs = spark.range(0, 400, 1, 8).select(F.repeat(F.concat(F.lit("plain words that name nobody "), F.char(97 + F.col("id") % 26)), 1500).alias("text")).cache()
    docs.count()

    def seconds(found):
        start = time.perf_counter()
        assert docs.where(found).count() == 0
        return time.perf_counter() - start

    # Each kind on its own is found where the whole pattern finds it.
    parts = spark.createDataFrame([(p,) for p in re.split(r"(?<=[,;.)]) ", TEXT)] + [(None,), ("",), ("F" * 32,)], "text string")
    assert parts.where(_matches(F.col("text")) != F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))).count() == 0
    whole, own = (min(seconds(found) for _ in range(3)) for found in (F.col("text").rlike(PATTERN), _matches(F.col("text"))))
    docs.unpersist()
    assert own < 0.6 * whole
