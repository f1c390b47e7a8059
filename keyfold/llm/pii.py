"""Personal data in texts, replaced by keyed surrogates of the same kind and format.

The same person, number or address gets the same surrogate in every document, and two
different ones never share a surrogate. A number's surrogate is the next one of its length
in an order that only the key tells, so there always is one. Other surrogates are drawn, and
none is a value that occurs in the texts. All steps are DataFrame functions; only found
values are shuffled, and texts without any stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.staging import staged

# Titles that announce a name, by the gender they tell, and other words that do.
MEN = ["Mr", "Mister", "Sir", "Herr", "Herrn", "Señor", "Sr", "Don", "Monsieur", "Господин"]
WOMEN = ["Mrs", "Ms", "Miss", "Madam", "Lady", "Frau", "Señora", "Señorita", "Sra", "Srta", "Dra", "Doña", "Madame", "Mademoiselle", "Mme", "Mlle", "Госпожа"]
ANYONE = ["Mx", "Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Profesor", "Professeur", "Доктор", "Профессор"]
INTRODUCED = ["[Nn]ame is", "[Nn]ame:", "[Nn]ame ist", "heiße", "m’appelle", "m'appelle", "llamo", "зовут"]
MEN, WOMEN, ANYONE = ([*titles, *(title.upper() for title in titles)] for titles in (MEN, WOMEN, ANYONE))
# Their first letters, tested first: few words go further.
TITLES = rf"(?:(?:(?=\p{{Lu}})(?:{'|'.join(MEN + WOMEN + ANYONE)})|(?=[Nnhmlз])(?:{'|'.join(INTRODUCED)}))\.? )"
# A possessive s is no part of a name.
NAME = r"\p{Lu}(?:\p{L}|['’-](?!s(?!\p{L}))(?=\p{L})){1,40}"
OUTSIDE = r"(?<![\p{L}\p{N}])"
BETWEEN = r"[^\p{L}\p{N}]{1,8}"


def digits(least: int) -> str:
    """What has at least so many digits, with few signs between them, lies ahead."""
    return rf"(?=(?:[^\p{{L}}\p{{N}}]{{0,8}}\d){{{least}}})"


SUMS = r"(?<!(?:(?:sha|SHA)-?(?:1|256|512)|md5|MD5|commit)[ :=]{1,3})"
VERSIONS = r"(?<!(?:[Vv]ersion|release) )"
STREETS = "Street|St\\.|Avenue|Ave\\.|Road|Rd\\.|Lane|Drive|Boulevard|Blvd\\.|Square"
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "name": rf"{TITLES}{{1,4}}{NAME}(?: {NAME})?",
    "key": rf"(?:(?=[a-fA-F]{{0,64}}[0-9])(?=[0-9a-fA-F]{{32}}){SUMS}[0-9a-fA-F]{{32,128}}|AKIA[0-9A-Z]{{16}}|gh[pousr]_[A-Za-z0-9]{{36}}|sk-[A-Za-z0-9-]{{20,90}})(?![\p{{L}}\p{{N}}])",
    "host": r"(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\p{L}\p{N}:])|(?:[0-9a-fA-F]{1,4}:){2,6}(?::[0-9a-fA-F]{1,4}){1,5}(?![\p{L}\p{N}:])",
    "address": rf"(?<!\.){VERSIONS}\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\.?\d)",
    "street": rf"\d{{1,5}} (?:{NAME} ){{1,2}}(?:{STREETS})(?!\p{{L}})",
    "iban": r"[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?(?![\p{L}\p{N}])",
    # Phone numbers, social security numbers, and card numbers, which start with 2 to 6 unless they have 16 digits.
    "number": rf"\+{digits(8)}(?:\d{{8,15}}(?!\d)|\d{{1,3}}{BETWEEN}\d{{2,4}}(?:{BETWEEN}\d{{2,4}}){{1,3}}(?!\d))"
    r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)|0\d{2,4}[ /-]\d{6,8}(?!\d)|\d{3}-\d{2}-\d{4}(?!\d)"
    r"|(?:\d(?:[ -]?\d){15}|[2-6]\d{3}(?:[ -]?\d){9,15})(?![ -]?\d)",
}
# All start outside of words, so a search passes over the rest of each word.
ANY = rf"{OUTSIDE}(?:{'|'.join(KINDS.values())})"
# What every kind needs, and most texts lack.
HINT = rf"[0-9@]|AKIA|gh[pousr]_|sk-|(?=[\p{{Lu}}Nnhmlз]){OUTSIDE}{TITLES}\p{{Lu}}"
# Words that may stand for a name where no title announces one.
MENTION = rf"{OUTSIDE}{NAME}(?![\p{{L}}\p{{N}}])"
# Sentences start with these, so without a title they are no names, even if one follows "Sr." or "Dr.".
OPENERS = ["The", "He", "She", "It", "They", "We", "You", "This", "That", "His", "Her", "In", "On", "At", "And", "But", "El", "La", "Der", "Die", "Das", "Er", "Sie", "Le", "Les", "Il", "Elle", "March", "April", "May", "June", "July", "August", "Sunday"]
# Kinds of names, in the order in which a mention is looked up.
NAMES = ["family", "woman", "man", "person"]

# Syllables and endings that made-up names are composed of, by script.
LATIN = ["ba", "de", "fi", "go", "lu", "ma", "ne", "ri", "so", "tu", "va", "be", "di", "ka", "lo", "mi"]
CYRILLIC = ["ба", "де", "фи", "го", "лу", "ма", "не", "ри", "со", "ту", "ва", "бе", "ди", "ка", "ло", "ми"]
ENDINGS = {"latin": {"man": "n", "woman": "a", "family": "sen", "person": "l"}, "cyrillic": {"man": "н", "woman": "на", "family": "нко", "person": "л"}}


def parts_of(match: Column) -> Column:
    """(kind, value) of what one match names: two for a first and a last name, else one.

    Values are free of formatting, so a number written in two ways is one value.
    """

    def part(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    words = F.split(F.regexp_replace(match, f"^{TITLES}{{1,4}}", ""), " ")
    family = part("family", F.element_at(words, -1))

    def told(titles: list[str]) -> Column:
        return match.rlike(rf"^{TITLES}{{0,3}}(?:{'|'.join(titles)})\.? ")

    kind = F.when(told(WOMEN), "woman").when(told(MEN), "man").otherwise("person")
    first = F.struct(kind.alias("kind"), words[0].alias("value"))

    def only(kind: str) -> Column:
        return match.rlike(f"^(?:{KINDS[kind]})$")

    return (
        F.when(match.contains("@"), F.array(part("email", F.lower(match))))
        .when(only("name"), F.when(F.size(words) > 1, F.array(first, family)).otherwise(F.array(family)))
        .when(only("key"), F.array(part("key", match)))
        .when(only("host"), F.array(part("host", F.lower(match))))
        .when(only("address"), F.array(part("address", match)))
        .when(only("street"), F.array(part("street", match)))
        .when(only("iban"), F.array(part("iban", F.replace(match, F.lit(" "), F.lit("")))))
        .otherwise(F.array(part("number", F.regexp_replace(match, r"\D", ""))))
    )


def scrambled(value: Column, digits: Column, letters: Column) -> Column:
    """``value`` with other digits and letters, of the same case, and all other signs kept."""

    def other(char: Column, at: Column) -> Column:
        letter = F.substring(letters, at % 60 + 1, F.lit(1))
        return (
            F.when(char.between("0", "9"), F.substring(digits, at % 60 + 1, F.lit(1)))
            .when(char.rlike(r"\p{Lu}"), F.upper(letter))
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def next_in_secret_order(value: Column, key: str) -> Column:
    """The digits that follow ``value`` among all of its length, in an order that only ``key`` tells.

    The order is a Feistel network: each half is shifted by a hash of the other in turn.
    """
    low = F.length(value) - F.floor(F.length(value) / 2)
    sizes = [F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")).cast("long") for n in (F.length(value) - low, low)]

    def shifted(halves: Column, turn: Column, sign: int) -> Column:
        def half(name: str, other: str, size: Column, own: int) -> Column:
            mixed = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), F.length(value).cast("string"), halves[other].cast("string")), 256)
            shift = F.conv(F.substring(mixed, 1, 15), 16, 10).cast("long") % size
            return F.when(turn % 2 == own, F.pmod(halves[name] + sign * shift, size)).otherwise(halves[name]).alias(name)

        return F.struct(half("high", "low", sizes[0], 0), half("low", "high", sizes[1], 1))

    start = F.struct(
        F.coalesce(F.nullif(F.substring(value, F.lit(1), (F.length(value) - low).cast("int")), F.lit("")).cast("long"), F.lit(0).cast("long")).alias("high"),
        F.substring(value, (F.length(value) - low + 1).cast("int"), low.cast("int")).cast("long").alias("low"),
    )

    def onward(halves: Column) -> Column:
        after = (halves["low"] + 1) % sizes[1]
        return F.struct(((halves["high"] + F.when(after == 0, 1).otherwise(0)) % sizes[0]).alias("high"), after.alias("low"))

    turns = F.array(*map(F.lit, range(4)))
    placed = F.aggregate(turns, start, lambda halves, turn: shifted(halves, turn, 1), onward)
    found = F.aggregate(F.reverse(turns), placed, lambda halves, turn: shifted(halves, turn, -1))

    def padded(name: str, length: Column) -> Column:
        return F.lpad(found[name].cast("string"), length.cast("int"), F.lit("0"))

    return F.concat(F.when(low < F.length(value), padded("high", F.length(value) - low)).otherwise(""), padded("low", low))


def card_check(body: Column) -> Column:
    """The check digit that card numbers have after ``body``."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda digit, at: digit.cast("int") * F.when(at % 2 == 0, 2).otherwise(1))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda total, n: total + n - F.when(n > 9, 9).otherwise(0)), F.lit(10))


def account_check(country: Column, body: Column) -> Column:
    """The two check digits of an international account number."""
    letters = [(F.ascii(F.substring(country, at, 1)) - 55).cast("string") for at in (1, 2)]
    rest = F.aggregate(F.split(F.concat(body, *letters, F.lit("00")), ""), F.lit(0), lambda total, digit: (total * 10 + digit.cast("int")) % 97)
    return 98 - rest


def renumbered(kind: Column, value: Column, key: str) -> Column:
    """Another number of the same length and beginning; its check digits are right if those of ``value`` are."""
    middle = F.substring(value, F.lit(2), F.length(value) - 2)
    other = next_in_secret_order(middle, key)
    first, last = F.substring(value, 1, 1), F.substring(value, -1, 1).cast("int")
    digit = F.pmod(last - card_check(F.concat(first, middle)) + card_check(F.concat(first, other)), F.lit(10))
    country, check, body = F.substring(value, 1, 2), F.substring(value, 3, 2).cast("int"), F.substring(value, F.lit(5), F.length(value))
    account = next_in_secret_order(body, key)
    checks = F.pmod(check - account_check(country, body) + account_check(country, account), F.lit(100))
    return F.when(kind == "iban", F.concat(country, F.lpad(checks.cast("string"), 2, "0"), account)).otherwise(F.concat(first, other, digit.cast("string")))


def drawn(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate that ``key`` gives a value at this attempt."""
    mixed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 256)
    digits, hexes = F.translate(mixed, "abcdef", "246813"), F.translate(mixed, "0123456789", "abcdefabcd")
    letters = F.translate(mixed, "0123456789", "ghklmnprst")

    def byte(at: int) -> Column:
        return F.conv(F.substring(mixed, at, 2), 16, 10).cast("int")

    def name(script: str, syllables: list[str]) -> Column:
        endings = ENDINGS[script] | {"street": ENDINGS[script]["person"]}
        ending = F.create_map(*(F.lit(x) for pair in endings.items() for x in pair))
        made = [F.element_at(F.array(*map(F.lit, syllables)), byte(at) % len(syllables) + 1) for at in (1, 3, 5)]
        # Later attempts draw from longer names, so there is always a free one.
        more = F.translate(F.substring(digits, F.lit(7), F.greatest(attempt, F.lit(0))), "0123456789", "aeiouaeiou" if script == "latin" else "аеиоуаеиоу")
        return F.concat(*made, more, ending[kind])

    person = F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic", CYRILLIC)).otherwise(name("latin", LATIN))
    # Later attempts at short mail addresses get more digits.
    more = F.substring(digits, F.lit(1), F.greatest(attempt - 2, F.lit(0)))
    local, host = F.substring_index(value, "@", 1), F.substring_index(F.substring_index(value, "@", -1), ".", 1)
    return (
        F.when(kind == "email", F.concat(scrambled(local, digits, letters), more, F.lit("@"), scrambled(host, F.reverse(digits), F.reverse(letters)), F.lit(".example.com")))
        .when(kind == "key", scrambled(value, digits, F.when(value.rlike("^[0-9a-fA-F]+$"), hexes).otherwise(letters)))
        # From 240 on, addresses belong to nobody.
        .when(kind == "address", F.concat_ws(".", byte(1) % 15 + 240, byte(3), byte(5), byte(7)))
        # These are set aside for examples.
        .when(kind == "host", F.concat_ws(":", F.lit("2001:db8"), *(F.substring(mixed, at, 4) for at in range(1, 25, 4))))
        .when(kind == "street", F.concat(byte(1) + 1, F.lit(" "), F.initcap(name("latin", LATIN)), F.lit(" "), F.regexp_extract(value, rf"({STREETS})$", 1)))
        .otherwise(F.when(value == F.upper(value), F.upper(person)).otherwise(F.initcap(person)))
    )


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct ``values`` (kind, value), with all surrogates distinct.

    Numbers follow a secret order. Of other values that drew the same surrogate one keeps it
    and the rest draw again, as do those whose surrogate is itself a value.
    """
    kind, value, attempt = F.col("kind"), F.col("value"), F.col("attempt")
    numbered = kind.isin("number", "iban")
    numbers = values.where(numbered).select("kind", "value", renumbered(kind, value, key).alias("surrogate"))
    table = values.where(~numbered).withColumn("attempt", F.lit(0))
    table = staged(table.withColumn("surrogate", drawn(kind, value, attempt, key)), "surrogates")
    real = table.select(F.col("kind").alias("of"), F.lower("value").alias("real")).distinct()
    while True:
        owners = table.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value"))["value"].alias("owner"))
        checked = table.join(owners, ["kind", "surrogate"]).join(real, (F.col("of") == kind) & (F.col("real") == F.lower("surrogate")), "left")
        checked = checked.withColumn("again", (F.col("owner") != value) | F.col("real").isNotNull())
        checked = staged(checked.select("kind", "value", "attempt", "surrogate", "again"), "surrogates")
        if checked.where("again").isEmpty():
            return checked.select("kind", "value", "surrogate").union(numbers)
        redrawn = F.when(F.col("again"), drawn(kind, value, attempt + 1, key)).otherwise(F.col("surrogate"))
        table = checked.select("kind", "value", (attempt + F.col("again").cast("int")).alias("attempt"), redrawn.alias("surrogate"))


def rewritten(match: Column, surrogates: Column) -> Column:
    """The match with its values replaced; ``surrogates`` maps (kind, value) to surrogate."""
    parts = parts_of(match)
    new = F.transform(parts, lambda part: surrogates[part])

    kind = parts[0]["kind"]
    signs = F.when(kind == "iban", r"[^A-Z\d]").otherwise(r"\D")

    def fill(text: Column, char: Column) -> Column:
        """The next sign of the new number in place of each one that counts."""
        at = F.length(F.regexp_replace(text, signs, F.lit(""))) + 1
        return F.concat(text, F.when(char.rlike("[A-Z0-9]"), F.substring(new[0], at, F.lit(1))).otherwise(char))

    return (
        F.when(kind.isin("number", "iban"), F.aggregate(F.split(match, ""), F.lit(""), fill))
        .when(kind.isin(NAMES), F.concat(F.regexp_extract(match, f"^{TITLES}{{1,4}}", 0), F.array_join(new, " ")))
        .otherwise(new[0])
    )


def filled(between: Column, new: Column) -> Column:
    """The pieces of a split text with ``new`` between them."""
    return F.array_join(F.transform(between, lambda part, at: F.concat(part, F.coalesce(F.get(new, at), F.lit("")))), "")


def mention(word: Column, surrogates: Column) -> Column:
    """The surrogate of a word that is a name in the same text, or null."""
    return F.when(~word.isin(OPENERS), F.coalesce(*(surrogates[F.struct(F.lit(kind).alias("kind"), word.alias("value"))] for kind in NAMES)))


def without_mentions(text: Column, surrogates: Column) -> Column:
    """``text`` with surrogates also for names that stand without a title."""
    new = F.transform(F.regexp_extract_all(text, F.lit(MENTION), F.lit(0)), lambda word: F.coalesce(mention(word, surrogates), word))
    return filled(F.split(text, MENTION, -1), new)


def mentions(text: Column, surrogates: Column) -> Column:
    """How many names ``without_mentions`` replaces."""
    return F.size(F.filter(F.regexp_extract_all(text, F.lit(MENTION), F.lit(0)), lambda word: mention(word, surrogates).isNotNull()))


def same_person(table: DataFrame) -> DataFrame:
    """``table`` with one surrogate for a first name, whether or not its title tells a gender."""
    told = table.where(F.col("kind").isin("man", "woman")).groupBy("value").agg(F.max_by("surrogate", "kind").alias("told"))
    known = F.when(F.col("kind") == "person", F.col("told"))
    return table.join(told, "value", "left").select("kind", "value", F.coalesce(known, "surrogate").alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and a column n_replaced.

    Found are mail, network and street addresses, phone, card, account and social security
    numbers, access keys, and names after a title or an introduction, which are then also
    replaced wherever else they stand as whole words in the same text. Check digits stay as
    right or wrong as they were. ``key`` decides the surrogates; whoever lacks it can't repeat
    them. Null and empty texts stay as they
    are with n_replaced 0, repeated rows are treated alike, and all columns are kept
    (one named n_replaced is replaced).
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text = F.col(text_col)
    has_any = F.coalesce(text.rlike(HINT) & text.rlike(ANY), F.lit(False))
    matches = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    # Texts are told apart by a hash: ids may be null or repeat. Two texts of one hash only share a map.
    found = docs.where(has_any).select(F.xxhash64(text).alias("of_text"), F.explode(F.array_distinct(matches)).alias("match"))
    found = staged(found.distinct().select("of_text", F.explode(parts_of(F.col("match"))).alias("part")).distinct(), "personal")
    table = same_person(surrogate_table(found.select("part.kind", "part.value").distinct(), key))
    named = found.select("of_text", "part.kind", "part.value").join(table, ["kind", "value"])
    entry = F.struct(F.struct("kind", "value").alias("part"), F.col("surrogate"))
    maps = named.groupBy("of_text").agg(F.map_from_entries(F.collect_list(entry)).alias("surrogates"))

    touched = docs.where(has_any).select(F.struct("*").alias("doc"), text.alias("text"), F.xxhash64(text).alias("of_text")).join(maps, "of_text")
    matches = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    new = F.transform(matches, lambda match: rewritten(match, F.col("surrogates")))
    between, surrogates = F.split("text", ANY, -1), F.col("surrogates")
    named = F.exists(F.map_keys(surrogates), lambda part: part["kind"].isin(NAMES))
    rest = F.when(named, F.transform(between, lambda part: without_mentions(part, surrogates))).otherwise(between)
    again = F.when(named, F.aggregate(between, F.lit(0), lambda n, part: n + mentions(part, surrogates))).otherwise(0)
    columns = [c for c in docs.columns if c != "n_replaced"]
    own = [filled(rest, new).alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in columns]
    clean = docs.where(~has_any).withColumn("n_replaced", F.lit(0)).select(*columns, "n_replaced")
    return clean.union(touched.select(*own, (F.size(matches) + again).alias("n_replaced")))
