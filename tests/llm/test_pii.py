"""Surrogates for personal data; all names and numbers here are made up for the test."""

import re

from pyspark.sql import functions as F

from keyfold.llm import pii

TEXTS = [
    "Call Mr. John Smith at +1 (555) 123-4567 or +1 555-123-4567, mail j.smith@corp.co.uk. Mrs. Ann Smith: 10.2.3.4",
    "Госпожа Анна Петрова, card 4111 1111 1111 1111 and 4111111111111111!",
    'token = "aab1c2d3e4f5aab1c2d3e4f5aab1c2d3e4f5aab1"',
    "Mr. Smith again, J.Smith@corp.co.uk.",
    "Clean: 12 apples, version 3.4, year 2024.",
    None,
    "",
]
SCHEMA = "doc_id int, text string, of_text string, doc int"


def test_surrogates_keep_kind_format_and_identity(spark):
    docs = spark.createDataFrame([(k, text, "own", 1) for k, text in enumerate(TEXTS)] + [(None, TEXTS[3], "own", 1)], SCHEMA)
    rows = pii.replace_personal_data(docs, "secret").collect()
    new = {row.doc_id: row.text for row in rows}
    assert {row.doc_id: row.n_replaced for row in rows} == {0: 6, 1: 3, 2: 1, 3: 2, 4: 0, 5: 0, 6: 0, None: 2}
    assert {row.of_text for row in rows} == {"own"} and [new[k] for k in (4, 5, 6)] == TEXTS[4:]
    first = re.fullmatch(r"Call Mr\. (\w+n) (\w+sen) at \+1 \((\d{3})\) (\d{3})-(\d{4}) or \+1 (\d{3})-(\d{3})-(\d{4}), mail (\S+@\S+\.example\.com)\. Mrs\. (\w+a) (\w+sen): (\d+(?:\.\d+){3})", new[0])
    assert first and first.groups()[2:5] == first.groups()[5:8]
    assert first[2] == first[11] and new[3] == new[None] == f"Mr. {first[2]} again, {first[9]}."
    second = re.fullmatch(r"Госпожа ([а-яА-Я]+на) ([а-яА-Я]+), card (\d{4} \d{4} \d{4} \d{4}) and (\d{16})!", new[1])
    assert second and second[3].replace(" ", "") == second[4] != "4111111111111111"
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new[2]) and new[2] != TEXTS[2]
    other = {row.doc_id: row.text for row in pii.replace_personal_data(docs, "another").collect()}
    assert all(other[k] != new[k] for k in range(4))


def test_names_are_also_replaced_where_no_title_stands(spark):
    texts = [
        "Mrs. Ann Smith called. Ann Smith said that Smith's car and Annex 5 are fine, Ann.",
        "Frau Prof. Dr. Eva Maier und Dr. Ann Smith. Maier ging.",
        "He met John Gray Sr. He and Dr. Lee's dog left. He saw Lee.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = pii.replace_personal_data(docs, "secret").orderBy("doc_id").collect()
    assert [row.n_replaced for row in rows] == [5, 3, 3]
    first = re.fullmatch(r"Mrs\. (\w+a) (\w+sen) called\. (\w+) (\w+) said that (\w+)'s car and Annex 5 are fine, (\w+)\.", rows[0].text)
    assert first and first[1] == first[3] == first[6] and first[2] == first[4] == first[5]
    second = re.fullmatch(r"Frau Prof\. Dr\. (\w+a) (\w+sen) und Dr\. (\w+) (\w+)\. (\w+) ging\.", rows[1].text)
    assert second and second[2] == second[5] and (second[3], second[4]) == (first[1], first[2])
    third = re.fullmatch(r"He met John Gray Sr\. \w+sen and Dr\. (\w+sen)'s dog left\. He saw (\w+)\.", rows[2].text)
    assert third and third[1] == third[2]


def test_surrogates_are_distinct_where_the_first_draw_collides(spark):
    values = spark.range(12_000).select(F.lit("family").alias("kind"), F.concat(F.lit("Name"), "id").alias("value"))
    drawn = values.withColumn("surrogate", pii.drawn(F.col("kind"), F.col("value"), F.lit(0), "secret"))
    assert drawn.select("surrogate").distinct().count() < 12_000
    table = pii.surrogate_table(values, "secret")
    assert table.select("surrogate").distinct().count() == table.count() == 12_000
    assert table.join(values, table["surrogate"] == values["value"]).isEmpty()


# What must be replaced, and what is no personal data.
PRIVATE = [
    "My name is John Smith", "MR. SMITH", "Call 030 1234567", "Call 555.123.4567", "At 221 Baker Street", "From 2001:db8:0:0:1:0:0:7", "From fe80:1:2::7",
    "GB82 1234 5698 7654 32", "4111-1111-1111-1111", "sk-abcdefghijklmnopqrstuv", "a@b.c",
]
PUBLIC = [
    "ISBN 978-3-16-148410-0", "at 1700000000000 ms", "sha256: " + "ab12" * 16, "version 1.2.3.4", "+5 10 20", "at 12:30:45", "+1 12 15",
    "1.2.3.4.5", "2024-01-02 03:04:05",
]


def test_what_is_replaced_and_what_stays(spark):
    docs = spark.createDataFrame(list(enumerate([*PRIVATE, *PUBLIC, "Mrs. May came in May"])), "doc_id int, text string")
    new = [row.text for row in pii.replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert [a for a, b in zip(PRIVATE, new, strict=False) if a == b] == []
    assert new[len(PRIVATE) : -1] == PUBLIC
    assert re.fullmatch(r"Mrs\. (?!May)\w+ came in May", new[-1])


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10


def test_every_number_of_a_length_gets_a_surrogate_and_keeps_its_check_digits(spark):
    short = spark.range(10_000).select(F.lit("number").alias("kind"), (F.col("id") + 10_000).cast("string").alias("value"))
    table = pii.surrogate_table(short, "secret").collect()
    assert len({row.surrogate for row in table}) == 10_000 and all(row.surrogate != row.value and row.surrogate[0] == "1" and len(row.surrogate) == 5 for row in table)
    values = [("number", "4111111111111111"), ("number", "4111111111111112"), ("number", "12345678"), ("iban", "GB82123456987654320012"), ("iban", "DE89370400440532013000")]
    found = {row.value: row.surrogate for row in pii.surrogate_table(spark.createDataFrame(values, "kind string, value string"), "secret").collect()}
    assert all(luhn(value) == luhn(new) for value, new in found.items() if value.isdigit())
    account = found["DE89370400440532013000"]
    assert account[:2] == "DE" and int(account[4:] + "1314" + account[2:4]) % 97 == 1


def test_an_empty_table(spark):
    assert pii.replace_personal_data(spark.createDataFrame([], SCHEMA), "secret").count() == 0
