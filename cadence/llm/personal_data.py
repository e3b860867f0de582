"""Find personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict formats with their checks give the base spans.  Beyond them, generous
patterns propose spans that may overlap: numbers in groups, addresses in
which "at" or "dot" is spelled out.  Boosted trees score each proposal by its
format and the words before it.  They learn from the proposals that strict
formats confirm and those that a check refutes, over all documents; the many
that are neither say nothing.  What confirms or refutes a proposal (a plus
sign, an at sign, the number of digits) is hidden from the trees.  A threshold
for each pattern, set for a stated precision, selects what is added.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import spans
from cadence.llm.boosting import boost, probability
from cadence.sources.tables import read_table

# A match starts where the one before ended or where its first run of characters does,
# which finds the same as trying every position but takes linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]

PROPOSALS = {
    "written_email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._-]{0,63}\x20?(?:@|[(\[]at[)\]]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]]|\x20dot\x20)\x20?[A-Za-z0-9-]{2,63}){1,4}",
    "number": r"(?<![A-Za-z0-9.+(-])[+(]?[0-9][0-9\x20().-]{5,28}[0-9](?![A-Za-z0-9])",
}
CONTEXT_BEFORE = 24
CONTEXT = {
    "reach": r"(?i)\b(?:tel|phone|call|mobile|cell|fax|text|whatsapp|telefon|anruf|appel|llam)",
    "money": r"(?i)\b(?:card|visa|master|credit|debit|payment|iban|account|konto|carte|tarjeta)",
    "write": r"(?i)\b(?:mail|contact|write|reach|kontakt|schreib|contacto|courriel)",
}
# A country code, which only numbers in strict format have.
COUNTRY = r"^\+[0-9]{1,3}[\x20.-]*"
# Begins with or ends in a year: a date or a span of years.
DATE = r"^(?:19|20)[0-9]{2}[\x20.-]+(?:[0-9]{1,2}|(?:19|20)[0-9]{2})(?:[^0-9]|$)|^[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2}(?:[^0-9]|$)"
# Endings of addresses: countries' two letters and the usual longer ones.
ENDING = r"(?i)[^a-z0-9-](?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|app|dev|online|shop|site|tech|cloud|email|test|example|invalid)$"
# A full stop and a blank end a sentence, not a part of an address.
SENTENCE = r"\.\x20"
PRECISION = 0.9
LEAST_CASES = 50


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits carries a valid check digit."""
    places = F.sequence(F.lit(1), F.length(number))

    def worth(i: Column) -> Column:
        digit = F.substr(number, F.length(number) - i + 1, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _card(match: Column) -> Column:
    number = digits(match)
    return F.when(F.length(number).between(13, 19), passes_luhn(number)).otherwise(False)


def _address(match: Column) -> Column:
    def small(part: Column) -> Column:
        number = F.ltrim(part, F.lit("0"))
        return F.when(F.length(number) <= 3, F.concat(F.lit("0"), number).cast("int") <= 255).otherwise(False)

    return F.forall(F.split(match, r"\."), small)


def base_spans(text: Column) -> Column:
    """Spans of strict formats, by kind and then by start."""
    return F.concat(
        spans.find(text, "email", EMAIL),
        spans.find(text, "ip", IP, _address),
        spans.find(text, "card", CARD, _card),
        spans.find(text, "phone", PHONE, lambda m: F.length(digits(m)).between(9, 15)),
    )


def proposals(text: Column) -> Column:
    """Structs ``span`` and ``before``, the characters in front of it."""
    found = F.concat(*[spans.find(text, kind, pattern) for kind, pattern in PROPOSALS.items()])
    start = lambda s: F.greatest(F.lit(0), s["start"] - CONTEXT_BEFORE)
    return F.transform(
        found, lambda s: F.struct(s.alias("span"), F.substr(text, start(s) + 1, s["start"] - start(s)).alias("before"))
    )


def refuted(proposal: Column) -> Column:
    """Whether a check rules out that the proposal is a phone number or an address."""
    text = proposal["span"]["text"]
    number = ~F.length(digits(text)).between(8, 15) | text.rlike(DATE)
    return F.when(proposal["span"]["kind"] == "number", number).otherwise(text.rlike(SENTENCE) | ~text.rlike(ENDING))


def features(proposal: Column) -> list[Column]:
    """Format and context as small whole numbers, without what confirms or refutes a proposal."""
    before, is_number = proposal["before"], proposal["span"]["kind"] == "number"
    text = F.regexp_replace(proposal["span"]["text"], COUNTRY, "")
    user = F.regexp_extract(text, "^[A-Za-z0-9._-]+", 0)
    return [
        F.array_position(F.array(*map(F.lit, PROPOSALS)), proposal["span"]["kind"]).cast("int"),
        (is_number & text.contains("(")).cast("int"),
        (is_number & text.contains(".")).cast("int"),
        (~is_number & user.rlike("[0-9._-]")).cast("int"),
        *[before.rlike(pattern).cast("int") for pattern in CONTEXT.values()],
    ]


def _learn(docs: DataFrame) -> tuple[float, list, dict[str, float]]:
    """Trees and a threshold for each kind of proposal, from all documents."""
    text = F.col("text")
    cases = (
        docs.select(proposals(text).alias("proposals"), base_spans(text).alias("base"))
        .where(F.size("proposals") > 0)
        .select(F.explode("proposals").alias("p"), "base")
        .select(
            F.array(*features(F.col("p"))).alias("x"),
            F.filter("base", lambda b: (b["start"] < F.col("p.span.end")) & (F.col("p.span.start") < b["end"]))["kind"].alias("kinds"),
            refuted(F.col("p")).alias("refuted"),
            F.when(F.col("p.span.kind") == "number", "phone").otherwise("email").alias("wanted"),
        )
        .withColumn("real", F.array_contains("kinds", F.col("wanted")))
        # Cards and IP addresses are no phone numbers.
        .where(F.col("real") | F.col("refuted") | (F.size("kinds") > 0))
        .groupBy("x")
        .agg(F.sum(F.col("real").cast("long")).alias("real"), F.count(F.lit(1)).alias("n"))
        .orderBy("x")
        .collect()
    )
    if not cases:
        return 0.0, [], {}
    x, real, n = (np.array([r[k] for r in cases], float) for k in ("x", "real", "n"))
    base, trees = boost(x, real, n)
    score = base + sum(np.array(t.scores)[t.side(x)] for t in trees)
    limits: dict[str, float] = {}
    for i, kind in enumerate(PROPOSALS, 1):
        own = np.flatnonzero(x[:, 0] == i)
        order = own[np.argsort(-score[own], kind="stable")]
        seen, right = np.cumsum(n[order]), np.cumsum(real[order])
        ends = np.append(np.diff(score[order]) != 0, True) if len(order) else np.zeros(0, bool)
        good = np.flatnonzero(ends & (seen >= LEAST_CASES) & (right >= PRECISION * seen))
        if len(good):
            limits[kind] = float(1 / (1 + np.exp(-score[order[good[-1]]]))) - 1e-9
    return base, trees, limits


def personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base`` (spans of strict formats) and ``found`` (those and what the trees select) to every row.

    A null text has none.  The two columns replace any of the same names; all
    others, and repeated rows, stay.
    """
    start, trees, limits = _learn(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    more = spans.no_spans()
    if limits:
        limit = F.create_map(*[F.lit(v) for pair in sorted(limits.items()) for v in pair])
        chosen = F.filter(
            proposals(text),
            lambda p: ~refuted(p) & (probability(features(p), start, trees) >= F.coalesce(limit[p["span"]["kind"]], F.lit(2.0))),
        )
        more = spans.apart_from(chosen["span"], F.col("base"))
    return docs.withColumn("base", base_spans(text)).withColumn("found", F.concat("base", more))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    found = personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[spans.count_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.encode(spans.joined(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        spans.joined(F.col("found")).alias("spans"),
    )
