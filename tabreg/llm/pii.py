"""Replace personal data by keyed surrogates that keep type, format, script and gender.

The same person, address or number gets the same surrogate in every document, however
it is written; different ones get different surrogates, which is checked over the
whole corpus. Everything is DataFrame expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.tables import HOT_KEYS
from tabreg.session import work_dir

FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|г-жа|κα)"
MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|Signor|г-н|κος)"
NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{L})(?!s(?!\p{L})))++"  # without a genitive 's
INITIALS = r"(?:\p{Lu}\.-?)++"
PERSON = rf"(?:{INITIALS} )*+{NAME}(?: (?:{INITIALS} )*+{NAME})*+"

# What is detected, in order of precedence.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "key": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{12,}+(?![a-z])",
    "secret": r"(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}\"?[^\s\"]{6,}+",
    "woman": rf"(?<!\p{{L}}){FEMALE}\.? {PERSON}",
    "man": rf"(?<!\p{{L}}){MALE}\.? {PERSON}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# Letters of invented names: consonants, vowels, and the ending of a woman's and a man's first name.
SCRIPTS = {
    r"\p{IsCyrillic}": ("бвгдклмнпрст", "аеиоу", "а", "н"),
    r"\p{IsGreek}": ("βγδκλμνπρστ", "αειοω", "α", "ν"),
    r"\p{L}": ("bdfghklmnprst", "aeiou", "a", "n"),
}
ALPHABETS = (("[0-9]", "0123456789"), ("[a-z]", "abcdefghijklmnopqrstuvwxyz"), ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
INITIAL_LETTERS = ("abcdefghijklmnopqrstuvwxyz", "àáâäåæçčéèêëíîïłñóôöøśšúûüýžź", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω")
DIGITS_ONLY = ("card", "phone", "ssn")
MAX_ATTEMPTS = 100


def find_personal_data(text: Column) -> Column:
    """All mentions in a text, in order."""
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def _kind(mention: Column) -> Column:
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(mention.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def _units(mention: Column, kind: Column) -> Column:
    """The parts of a mention that get a surrogate of their own: type and canonical value.

    A word of a name is known by itself alone, wherever it stands in the name; words before the
    last are first names and tell the ``gender`` of those who bear them. Initials stay initials;
    numbers are reduced to their digits, so that every way to write one is the same number."""

    def unit(kind: Column, value: Column, gender: Column | None = None) -> Column:
        gender = F.lit(None) if gender is None else gender
        return F.struct(kind.alias("kind"), value.alias("value"), gender.cast("string").alias("gender"))

    names = F.split(F.lower(F.regexp_extract(mention, rf"^\S+ ({PERSON})$", 1)), " ")
    whole = F.when(kind.isin(*DIGITS_ONLY), F.regexp_replace(mention, "[^0-9]", "")).when(kind == "email", F.lower(mention))
    whole = whole.when(kind == "secret", F.regexp_extract(mention, r"[=:]\s*\"?([^\s\"]+)$", 1)).otherwise(mention)

    def person(words: Column) -> Column:
        return F.transform(words, lambda n, i: unit(F.when(n.contains("."), F.lit("initial")).otherwise(F.lit("name")), n, F.when(i < F.size(words) - 1, kind)))

    people = F.element_at(F.transform(F.array(names), person), 1)  # splits the name once
    return F.when(kind.isin("woman", "man"), people).otherwise(F.array(unit(kind, whole)))


def _pick(alphabet: str, seed: Column, position: Column) -> Column:
    return F.substring(F.lit(alphabet), (F.pmod(F.xxhash64(seed, position), F.lit(len(alphabet))) + 1).cast("int"), F.lit(1))


def _surrogate(kind: Column, value: Column, gender: Column, seed: Column, attempt: Column) -> Column:
    """A value of the same shape, drawn by ``seed``. After some failed attempts names and
    other free text grow, so that there is always room for another one."""
    longer = F.concat(F.repeat(F.lit("a"), F.greatest(attempt - 4, F.lit(0))), value)

    def characters(v: Column) -> Column:
        return F.filter(F.split(v, ""), lambda c: c != "")

    def same_class(c: Column, i: Column) -> Column:
        out = c
        for pattern, alphabet in ALPHABETS:
            out = F.when(c.rlike(pattern), _pick(alphabet, seed, i)).otherwise(out)
        return out

    spelled = F.lit(None).cast("string")
    for script, (consonants, vowels, female, male) in reversed(SCRIPTS.items()):
        letters = F.array_join(F.transform(characters(longer), _name_letter(consonants, vowels, seed)), "")
        ending = F.when(gender == "woman", female).when(gender == "man", male).otherwise("")
        spelled = F.when(value.rlike(script), F.concat(letters, ending)).otherwise(spelled)
    shaped = F.array_join(F.transform(characters(longer), same_class), "")
    numbers = F.array_join(F.transform(characters(value), lambda c, i: F.when(i == 0, c).otherwise(_pick("0123456789", seed, i))), "")
    body = F.substring(numbers, F.lit(1), F.length(numbers) - 1)
    checked = F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), lambda n: F.call_function("luhn_check", n)), 1)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string")), ".")
    top = F.regexp_extract(value, r"(\.[^.]+)$", 1)
    address = F.concat(F.array_join(F.transform(characters(F.concat(F.repeat(F.lit("a"), F.greatest(attempt - 4, F.lit(0))), F.regexp_replace(value, r"\.[^.]+$", ""))), same_class), ""), top)
    hexadecimal = F.substring(F.repeat(F.sha2(seed, 256), (F.length(longer) / 64 + 1).cast("int")), F.lit(1), F.length(longer))
    return (
        F.when(kind == "name", spelled)
        .when(kind == "ip", octets)
        .when((kind == "card") & F.call_function("luhn_check", value), checked)
        .when(kind.isin(*DIGITS_ONLY), numbers)
        .when(kind == "email", address)
        .when(kind == "key", F.concat(F.lit("AKIA"), F.substring(shaped, F.lit(5), F.length(shaped))))
        .when(value.rlike("^[0-9a-f]+$"), hexadecimal)
        .otherwise(shaped)
    )


def _name_letter(consonants: str, vowels: str, seed: Column):
    def letter(c: Column, i: Column) -> Column:
        return F.when(~c.rlike(r"\p{L}"), c).when(i % 2 == 0, _pick(consonants, seed, i)).otherwise(_pick(vowels, seed, i))

    return letter


def _other_initials(value: Column, key: str) -> Column:
    """Initials moved along their alphabet by a step that ``key`` decides, so that different
    ones stay different."""
    step = int.from_bytes(hashlib.sha256(key.encode()).digest()[:8], "big")
    turned = [a[n:] + a[:n] for a in INITIAL_LETTERS for n in [1 + step % (len(a) - 1)]]
    return F.translate(value, "".join(INITIAL_LETTERS), "".join(turned))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct ``kind, value`` a ``surrogate`` of its own that is no real value;
    ``gender`` (woman, man or NULL) decides how a name ends.

    Candidates that collide with a real value, an assigned surrogate or each other (the
    smallest value wins) are drawn again until none is left.
    """
    taken = entities.select("kind", F.col("value").alias("surrogate"))
    done, left, attempt = None, entities, 0
    while attempt == 0 or not left.isEmpty():
        if attempt == MAX_ATTEMPTS:
            raise ValueError("there are more distinct values of a kind than surrogates of its format")
        seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "value", F.lit(attempt)), 256)
        drawn = left.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("gender"), seed, F.lit(attempt)))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("value").alias("value")).checkpoint()
        done = free if done is None else done.unionByName(free)
        taken = taken.unionByName(free.select("kind", "surrogate"))
        left = left.join(free, ["kind", "value"], "left_anti").checkpoint()
        attempt += 1
    return done


def _rendered(mention: Column, kind: Column, surrogates: Column) -> Column:
    """Write surrogates the way the mention was written."""
    first = F.element_at(surrogates, 1)

    def step(s: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        shown = F.when(digit, F.substring(first, s["at"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(s["out"], shown).alias("out"), (s["at"] + digit.cast("int")).alias("at"))

    digits = F.aggregate(F.split(mention, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step, lambda s: s["out"])
    title = F.regexp_extract(mention, r"^(\S+ )", 1)
    label = F.regexp_extract(mention, r"^([^=:]+[=:]\s*\"?)", 1)
    shouted = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return (
        F.when(kind.isin("woman", "man"), F.concat(title, F.array_join(F.transform(surrogates, lambda s: F.when(s.contains("."), F.upper(s)).otherwise(F.initcap(s))), " ")))
        .when(kind.isin(*DIGITS_ONLY), digits)
        .when(kind == "secret", F.concat(label, first))
        .when((kind == "email") & shouted, F.upper(first))
        .otherwise(first)
    )


def _without_names(text: Column, people: Column) -> Column:
    """``text`` with each capitalised word that ``people`` (value, surrogate) names replaced."""
    word = rf"(?<!\p{{L}}){NAME}"

    def other(before: Column, w: Column) -> Column:
        new = F.get(F.filter(people, lambda p: p["value"] == F.lower(w)), F.lit(0))["surrogate"]
        return F.concat(before, F.coalesce(F.when(w == F.upper(w), F.upper(new)).otherwise(F.initcap(new)), w, F.lit("")))

    return F.array_join(F.zip_with(F.split(text, word, -1), F.regexp_extract_all(text, F.lit(word), F.lit(0)), other), "")


def ordinary_words(texts: DataFrame, text_col: str) -> DataFrame:
    """``value``: the words, in lower case, that most of their uses in ``texts`` write in lower case."""
    words = texts.select(F.explode(F.split(text_col, r"[^\p{L}'’-]+")).alias("word"))
    uses = words.groupBy(F.lower("word").alias("value")).agg(F.count_if(F.col("word") == F.lower("word")).alias("small"), F.count("*").alias("n"))
    return uses.where("2 * small > n").select("value")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every mention in ``text_col`` replaced; other columns and all rows stay.

    Names are found by a title before them, and then without one in the rest of the same text,
    except for words that ``docs`` mostly write in lower case, such as "will" and "young".
    A NULL text stays NULL, and a text without personal data as it is. ``key`` decides the
    surrogates: keep it secret, and keep it to get the same ones again. Only mentions are
    exchanged between tasks, and texts once, to meet their surrogates; texts with very many
    copies stay where they are.
    """
    work_dir(docs.sparkSession)
    text = F.col(text_col)
    # A text is known by its hash, so that copies share one list of replacements.
    hashes = [F.xxhash64(text).alias("_text_a"), F.xxhash64(F.lit(1), text).alias("_text_b")]
    names = ["_text_a", "_text_b"]
    found = docs.select(*hashes, F.array_distinct(find_personal_data(text)).alias("mentions"))
    texts = found.groupBy(*names).agg(F.first("mentions").alias("mentions"), F.count("*").alias("copies")).checkpoint()
    spots = texts.select(*names, F.explode("mentions").alias("mention"))
    mentions = spots.select("mention").distinct().withColumn("mention_kind", _kind(F.col("mention")))
    parts = mentions.select("*", F.posexplode(_units(F.col("mention"), F.col("mention_kind"))).alias("at", "unit"))
    parts = parts.select("mention", "mention_kind", "at", "unit.*").checkpoint()
    units = parts.groupBy("kind", "value").agg(F.mode("gender", True).alias("gender")).checkpoint()
    initials = units.where("kind = 'initial'").select("kind", "value", _other_initials(F.col("value"), key).alias("surrogate"))
    surrogates = assign_surrogates(units.where("kind != 'initial'"), key).unionByName(initials)
    ordinary = ordinary_words(docs, text_col).select(F.lit("name").alias("kind"), "value", F.lit(True).alias("ordinary"))
    surrogates = surrogates.join(ordinary, ["kind", "value"], "left")
    words = parts.join(surrogates, ["kind", "value"]).groupBy("mention", "mention_kind").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate", "kind", "value", "ordinary"))).alias("words"))
    people = F.transform(F.filter("words", lambda w: (w["kind"] == "name") & w["ordinary"].isNull()), lambda w: F.struct(w["value"].alias("value"), w["surrogate"].alias("surrogate")))
    replaced = words.select("mention", _rendered(F.col("mention"), F.col("mention_kind"), F.col("words.surrogate")).alias("replacement"), people.alias("people"))
    lists = spots.join(replaced, "mention").groupBy(*names).agg(F.map_from_entries(F.collect_list(F.struct("mention", "replacement"))).alias("_new"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("people")))).alias("_people")).checkpoint()

    rows = texts.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    hot = texts.where(F.col("copies") * HOT_KEYS > rows).select(*names)  # fewer than HOT_KEYS texts
    hashed = docs.select("*", *hashes)
    near = hashed.join(F.broadcast(hot.join(lists, names, "left")), names)
    far = hashed.join(F.broadcast(hot), names, "left_anti").join(lists, names, "left")
    new = F.transform(find_personal_data(text), lambda m: F.element_at("_new", m))
    mended = F.zip_with(F.split(text, ANY, -1), new, lambda before, name: F.concat(F.when(F.size("_people") > 0, _without_names(before, F.col("_people"))).otherwise(before), F.coalesce(name, F.lit(""))))
    out = F.when(F.col("_new").isNull(), text).otherwise(F.array_join(mended, ""))
    return near.unionByName(far).select(*[out.alias(c) if c == text_col else F.col(c) for c in docs.columns])
