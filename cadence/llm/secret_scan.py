"""Find credentials in texts: known formats, and strings that look random.

A long string of letters and digits is tested for randomness under the
encoding that its characters suggest: chi-squared tests of how evenly it uses
the alphabet and its classes (capitals, small letters, digits, signs), a test
of the number of runs of one class, and serial correlation of neighbours.
Names, paths and words fail at least one of them.  How low a p-value must be
to call a string ordinary is set for each length class over the whole corpus,
so that at most a stated share of the reported strings are ordinary ones
(false-discovery control).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import spans
from cadence.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the smallest alphabet to the largest; a string has the first that holds all its characters.
ALPHABETS = [DIGITS + "ABCDEF", DIGITS + LOWER, UPPER + DIGITS, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/_-"]
CLASSES = [UPPER, LOWER, DIGITS, "+/_-"]
CLASS_RUN = "[A-Z]+|[a-z]+|[0-9]+|[+/_-]+"
FALSE_SHARE = 0.01
# No string with a p-value up to this is reported, random or not.
SURELY_ORDINARY = 0.05
WINDOW = 64


def base_spans(text: Column) -> Column:
    """Assignments of a value of 12 or more characters, cloud access keys, and long hexadecimal numbers."""
    return spans.by_start(
        F.concat(
            spans.find(text, "assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 12),
            spans.find(text, "access", ACCESS),
            spans.find(text, "hex", HEX),
        ),
        KINDS,
    )


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation, error below 0.0002)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070565 * z * z * z)))


def _encoding(alphabet: str) -> Column:
    """An alphabet, the share of each class in it, and what random strings over it do.

    ``change`` is the chance that two neighbours differ in class, ``linked`` the
    covariance of that for two pairs with a common character.
    """
    shares = [sum(c in alphabet for c in members) / len(alphabet) for members in CLASSES]
    change = 1 - sum(p * p for p in shares)
    linked = sum(p * (1 - p) ** 2 for p in shares) - change**2
    return F.struct(
        F.lit(alphabet).alias("letters"),
        F.lit(float(len(alphabet))).alias("size"),
        F.array(*map(F.lit, shares)).alias("shares"),
        F.lit(float(sum(p > 0 for p in shares) - 1)).alias("freedom"),
        F.lit(change).alias("change"),
        F.lit(linked).alias("linked"),
    )


def windows(candidate: Column) -> Column:
    """The whole string, or if it is longer than 64 characters, windows of that length that cover it.

    Each begins in the middle of the one before, and the last one ends with the
    string, so a random stretch isn't judged only together with what surrounds it.
    """
    last = F.length(candidate) - WINDOW + 1
    starts = F.array_distinct(F.concat(F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(WINDOW // 2)), F.array(F.greatest(last, F.lit(1)))))
    return F.transform(starts, lambda at: F.substr(candidate, at, F.lit(WINDOW)))


def randomness(string: Column) -> Column:
    """Struct ``p`` and ``class``: how well a string fits random characters, and its length class.

    ``p`` is four times the least p-value of the four tests, at most 1.
    """
    encoding = F.coalesce(
        *[F.when(F.translate(string, a, "") == "", _encoding(a)) for a in ALPHABETS], _encoding(ALPHABETS[-1])
    )

    def sums(x: Column) -> Column:
        string, encoding = x["string"], x["encoding"]
        n, middle = F.length(string).cast("double"), (encoding["size"] + 1) / 2
        letters = F.regexp_extract_all(string, F.lit("."), F.lit(0))
        codes = F.transform(letters, lambda c: F.call_function("instr", encoding["letters"], c) - middle)
        products = F.zip_with(F.slice(codes, F.lit(2), F.size(codes)), F.slice(codes, F.lit(1), F.size(codes) - 1), lambda a, b: a * b)
        squares = F.transform(F.array_distinct(letters), lambda c: F.pow(n - F.length(F.replace(string, c, F.lit(""))), F.lit(2)))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        surplus = F.lit(0.0)
        for i, members in enumerate(CLASSES):
            expected = n * encoding["shares"][i]
            square = F.pow(n - F.length(F.translate(string, members, "")) - expected, F.lit(2))
            surplus = surplus + F.when(expected > 0, square / expected).otherwise(0.0)
        return F.struct(
            n.alias("n"),
            encoding.alias("encoding"),
            (F.regexp_count(string, F.lit(CLASS_RUN)) - 1).alias("changes"),
            total(products).alias("products"),
            total(squares).alias("squares"),
            surplus.alias("surplus"),
        )

    def tests(x: Column) -> Column:
        n, e = x["n"], x["encoding"]
        size = e["size"]
        letters = (size / n * x["squares"] - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        # The cube root of a chi-squared value is close to normal, also with few degrees of freedom.
        spread = 2 / (9 * e["freedom"])
        classes = (F.cbrt(x["surplus"] / e["freedom"]) - (1 - spread)) / F.sqrt(spread)
        variance = (n - 1) * e["change"] * (1 - e["change"]) + 2 * (n - 2) * e["linked"]
        runs = F.abs(x["changes"] - (n - 1) * e["change"]) / F.sqrt(variance)
        serial = F.abs(x["products"]) / ((size * size - 1) / 12 * F.sqrt(n - 1))
        p = F.least(F.lit(1.0), 4 * F.least(_tail(letters), _tail(classes), 2 * _tail(runs), 2 * _tail(serial)))
        return F.struct(p.alias("p"), (F.concat(size.cast("int"), F.lit("-"), F.floor(2 * F.log2(n)))).alias("class"))

    # Arrays of one element hold what would otherwise be worked out again for every character.
    inputs = F.array(F.struct(string.alias("string"), encoding.alias("encoding")))
    return F.transform(F.transform(inputs, sums), tests)[0]


def candidates(text: Column) -> Column:
    """Long strings that mix letters and digits, with the test results of their windows."""
    found = spans.find(text, "random", CANDIDATE, lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"))
    return F.transform(found, lambda s: F.struct(s.alias("span"), F.transform(windows(s["text"]), randomness).alias("tests")))


def ordinary_below(docs: DataFrame, share: float = FALSE_SHARE) -> dict[str, float]:
    """For each length class, the p-value up to which strings are called ordinary.

    P-values of random strings are spread evenly, those of ordinary ones lie
    near 0.  So the strings above 0.2 tell how many random ones there are, and
    what lies below in excess of them is ordinary.  The limit is the least at
    which ordinary strings are at most ``share`` of those above it, and 0.05 if
    none below is.  P-values are counted over all documents in steps of a
    twentieth of a power of ten, so the table has a fixed size.
    """
    tests = docs.select(F.explode(F.flatten(candidates(F.col("text"))["tests"])).alias("t")).select("t.class", "t.p")
    step = F.ceil(20 * F.log10(F.greatest(F.lit(1e-30), F.col("p"))))
    counts = tests.groupBy("class", step.cast("int").alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()
    limits: dict[str, float] = {}
    for name in {r["class"] for r in counts}:
        rows = sorted((10 ** (r.step / 20), r.n) for r in counts if r["class"] == name)
        random = sum(n for p, n in rows if p > 0.2) / 0.8
        limits[name] = SURELY_ORDINARY
        for limit in [0.0] + [p for p, _ in rows if p < SURELY_ORDINARY]:
            above = sum(n for p, n in rows if p > limit)
            doubtful = sum(n for p, n in rows if limit < p <= SURELY_ORDINARY)
            if doubtful - random * (SURELY_ORDINARY - limit) <= share * above:
                limits[name] = limit
                break
    return limits


def secrets(docs: DataFrame, share: float = FALSE_SHARE) -> DataFrame:
    """Add ``base`` (spans of known formats) and ``found`` (those and random strings) to every row.

    Spans are sorted by start.  A null or empty text has none, a very long one
    is searched in full.  Repeated rows stay, each with its spans; an empty table
    gives an empty result.  The two columns replace any of the same names; all
    others stay.
    """
    limits = ordinary_below(docs, share)
    limit = F.create_map(*[F.lit(x) for pair in [("", 0.0), *sorted(limits.items())] for x in pair])
    text = F.coalesce(F.col("text"), F.lit(""))
    passes = lambda t: t["p"] > F.coalesce(F.element_at(limit, t["class"]), F.lit(0.0))
    looks_random = F.filter(candidates(text), lambda c: F.exists(c["tests"], passes))
    more = spans.apart_from(looks_random["span"], F.col("base"))
    return docs.withColumn("base", base_spans(text)).withColumn("found", spans.by_start(F.concat("base", more), KINDS))


def redact(docs: DataFrame, by: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all other columns, and rows, stay as they are.

    ``n_chars``, where there is such a column, is counted anew for changed texts.
    """
    row = docs.select(F.struct("*").alias("row"), "text")
    new = secrets(row).withColumn("new", spans.replaced(F.col("text"), F.col("found"), by))
    values = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("new")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        values["n_chars"] = F.when(F.size("found") > 0, F.length("new").cast(kind)).otherwise(values["n_chars"])
    return new.select(*[v.alias(c) for c, v in values.items()])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    found = secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[spans.count_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.encode(spans.joined(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        spans.joined(F.col("found")).alias("spans"),
    )
