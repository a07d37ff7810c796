"""Find personal data in texts, and mask it.

Exact formats (e-mail and network addresses, payment cards, international phone
numbers) are always spans. Loose generators propose further candidates that may
overlap: anything around an at sign, spelt out or not, any long grouping of digits,
and account numbers that begin with letters. Boosted trees judge these by their
form and the words around them. They learn from candidates of the corpus that
match an exact format or lack any sign of personal data, and from made-up phrases
with national phone numbers, accounts, spelt-out addresses and their lookalikes.
For each generator a threshold, calibrated on examples kept back, selects the spans.

Everything is a column expression or a Spark ML model, so texts never leave the JVM.
Time grows evenly with the length of a text and the number of its matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import isqrt
from operator import or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.tables import stored, with_texts

# Possessive forms of the formats: the same matches, without backtracking in long runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

CONTACT = (r"(?<![^\s(\[<])[^\s@(\[]{1,64}+(?:\s?(?:@|\(at\)|\[at\])\s?|\sat\s(?=\S{1,63}\sdot\s))[^\s@(\[]{2,255}+"
           r"(?:\s?(?:\(dot\)|\[dot\]|\sdot\s)\s?[^\s@(\[]{2,63}+)*+")
NUMBER = r"[+(]?[0-9](?:[\x20().\-/]{0,2}+[0-9]){6,}+"
ACCOUNT = r"[A-Z]{2}[0-9]{2}(?<![A-Za-z0-9][A-Z]{2}[0-9]{2})(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[0-9]{1,3})?+(?![A-Za-z0-9])"
GENERATORS = {"contact": CONTACT, "number": NUMBER, "account": ACCOUNT}
SIGNS = {"email": ("@",), "phone": ("+",), "contact": ("@", "(at)", "[at]", "dot")}   # every match holds one of them

PHRASES = 8_000          # made-up phrases that the trees learn from
PHRASE_SHARE = 0.4       # their least weight, as a share of that of the corpus
PRECISION = 0.95         # of candidates above a threshold, on examples kept back
NEAR = 24                # characters before and after a candidate that count as its context
BLOCK_BITS = 10          # texts are masked in blocks of 1024 characters

CALLS = r"(?i)\b(?:(?:tele)?phone|tel|call|ring|mobile|cell|fax|reach|whatsapp|telefon|handy|t[eé]l[eé]phone|t[eé]l|tel[eé]fono|m[oó]vil)\b[^0-9]*$"
ACCOUNTS = r"(?i)\b(?:account|iban|ssn|passport|card|konto|ausweis|compte|passeport|cuenta|pasaporte)\b[^0-9]*$"
COUNTS = r"(?i)\b(?:order|invoice|item|isbn|part|version|ticket|build|serial|total|page|pages|between|since|id|sku)\b[^0-9]*$"
DATE = r"\b(?:19|20)[0-9]{2}[-/.][01]?[0-9][-/.][0-3]?[0-9]\b|\b[0-3]?[0-9][-/.][0-3]?[0-9][-/.](?:19|20)[0-9]{2}\b"
FEATURES = ("length", "digits", "letters", "blanks", "dots", "dashes", "slashes", "brackets", "at", "spelt_at", "domain",
            "leading_zero", "checked", "dated", "near_digits", "near_letters", "calls", "accounts", "counts", "glued")

# Made-up phrases: label, words before, forms (# is a digit, ~ a letter).
NUMBERS = ("0## #### ####", "0#### ######", "0##/#######", "0# ## ## ## ##", "(###) ###-####", "###-###-####", "0##-########")
PHRASE_KINDS = (
    (1, ("call me on", "phone:", "Tel.", "my mobile is", "Telefon", "tél. :", "teléfono", "fax", "ring", "reach us at"),
     (*NUMBERS, "### ### ###", "### ####", "########", "### ### ####")),
    (1, ("you find me under", "ask for Ann,", "Best wishes,", "Anna Example,", "the office:", "und", "para"), NUMBERS),
    (1, ("account number", "passport no.", "SSN", "Konto", "compte", "cuenta", "account:"), ("########", "### ## ####", "###-##-####", "##########")),
    (1, ("IBAN", "pay to", "transfer it to", "account", "from"),
     ("DE## #### #### #### #### ##", "FR############", "ES## #### #### #### #### ####", "GB## ABCD #### #### #### ##")),
    (1, ("write to", "mail", "contact", "or", "I am", "ask", "from", "und", "para"),
     ("~~~~ (at) ~~~~~~.org", "~~~~~.~~~ [at] ~~~~~ [dot] com", "~~~~~(at)~~~~~~.net", "~~~~ at ~~~~~~ dot org", "~~~~~# (at) ~~~~ (dot) de",
      "~~~~~~ @ ~~~~~~.com")),
    (0, ("order", "invoice no.", "item", "ISBN", "part", "version", "ticket", "build", "serial", "total", "id"),
     (*NUMBERS, "#######", "########", "#### #### ####", "978-#-##-######-#", "#.###.###", "################", "##########")),
    (0, ("about", "in", "on", "of", "the", "and", "with", "were", "und", "de"),
     ("19## - 20##", "#.###.###", "### ### ###", "#######", "########", "##########", "################",
      "0.########", "#, ###, ###")),
    (0, ("on", "from", "until", "call", "account", "since", "am", "le", "the"),
     ("20##-0#-1# 1#", "20##-0#-1#", "19##-1#-2#", "2#.0#.20##", "1#/0#/20##", "0#.0#.19##", "20##/0#/1#", "0#/1#/20## 1#")),
    (0, ("token", "commit", "hash =", "key", "blob"), ("~##~#########~~#", "~~########~##~", "####~~#########", "~~##~~########")),
    (0, ("sold", "we", "meet", "apples", "about", "see"), ("~~~~ (at) ~~~~", "~~~~ @ #.## each", "~~~~~ @ ~~~~", "~~~~ [at] the ~~~~~", "~~~~ @~~~~~~")),
    (0, ("model", "code", "see", "type", "under"), ("AB## #### ####", "XK##ABCD####", "NO## PQRS TUVW")),
)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when((F.length(digits) - i) % 2 == 1, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of an exact format is a span; candidates of the generators aren't yet."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(kind == "email")


def _features(match: Column, before: Column, after: Column) -> Column:
    near = F.concat(before, after)

    def count(s: Column, signs: str) -> Column:
        return F.length(F.regexp_replace(s, f"[^{signs}]", ""))

    values = (F.length(match), count(match, "0-9"), count(match, r"\p{L}"), count(match, r"\x20"), count(match, "."), count(match, r"\-"),
              count(match, "/"), count(match, "()"), match.contains("@"), match.rlike(r"[(\[]at[)\]]|\sat\s"),
              match.rlike(r"(?:\.|[(\[]dot[)\]]\s?|\sdot\s)\p{L}{2,}\W*$"), match.rlike("^[(]?0"), _valid("card", match), match.rlike(DATE), count(near, "0-9"), count(near, r"\p{L}"),
              before.rlike(CALLS), before.rlike(ACCOUNTS), before.rlike(COUNTS), before.rlike(r"\w$") | after.rlike(r"^\w"))
    return F.array(*[v.cast("double") for v in values])


def _matches(docs: DataFrame) -> DataFrame:
    """Add to the rows (..., body) an array of the matches of all patterns, and drop the body.

    Each match has the rank of its pattern, its place among that pattern's matches, the
    length of the gap before it and its own; places in the text follow from their sums.
    """
    patterns = KINDS | GENERATORS
    others = [c for c in docs.columns if c != "body"]
    nothing = F.array().cast("array<string>")

    def matches(kind: str) -> Column:
        found = F.regexp_extract_all("body", F.lit(patterns[kind]), F.lit(0))
        signs = [F.col("body").contains(sign) for sign in SIGNS.get(kind, ())]
        return F.when(reduce(or_, signs), found).otherwise(nothing) if signs else found

    rows = docs.select("*", *[matches(k).alias(f"{k}_match") for k in patterns])
    rows = rows.select("*", *[F.when(F.size(f"{k}_match") > 0, F.split("body", p, -1)).otherwise(nothing).alias(f"{k}_before")
                              for k, p in patterns.items()])
    rows = rows.select("*", *[F.slice(f"{k}_before", F.lit(2), F.size(f"{k}_match")).alias(f"{k}_after") for k in patterns])

    def found(kind: str, rank: int) -> Column:
        def near(m: Column) -> Column:
            before = m[f"{kind}_before"]
            return F.struct(m[f"{kind}_match"].alias("match"), F.length(before).alias("gap"), F.right(before, F.lit(NEAR)).alias("before"),
                            F.left(m[f"{kind}_after"], F.lit(NEAR)).alias("after"))

        def hit(m: Column, place: Column) -> Column:
            features = _features(m["match"], m["before"], m["after"]) if kind in GENERATORS else F.lit(None).cast("array<double>")
            return F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), place.alias("place"), m["gap"].alias("gap"),
                            F.length(m["match"]).alias("size"), _valid(kind, m["match"]).alias("exact"), features.alias("features"))

        whole = F.slice(F.arrays_zip(f"{kind}_match", f"{kind}_before", f"{kind}_after"), F.lit(1), F.size(f"{kind}_match"))
        return F.transform(F.transform(whole, near), hit)

    return rows.select(*others, F.concat(*[found(k, i) for i, k in enumerate(patterns)]).alias("hits"))


def _located(rows: DataFrame) -> DataFrame:
    """One row for each match, with start, end and whether it ``touches`` an exact span; one without a match for other texts."""
    others = [c for c in rows.columns if c != "hits"]
    hits = rows.repartition("row").select(*others, F.explode_outer("hits").alias("hit")).select(*others, "hit.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "rank").orderBy("place")).cast("int")
    hits = hits.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    up, down = (Window.partitionBy("row").orderBy(o) for o in (F.asc("start"), F.desc("start")))
    return (hits.withColumn("last_end", F.max(F.when(F.col("exact"), F.col("end"))).over(up))
            .withColumn("next_start", F.min(F.when(F.col("exact"), F.col("start"))).over(down))
            .withColumn("touches", F.coalesce(F.col("last_end") > F.col("start"), F.lit(False))
                        | F.coalesce(F.col("next_start") < F.col("end"), F.lit(False))))


def made_up_phrases(spark: SparkSession, rows: int = PHRASES) -> DataFrame:
    """Phrases (row, label, body) with personal data (1) or a lookalike (0), all invented."""
    def pick(options: Column, salt: int) -> Column:
        return F.get(options, F.pmod(F.xxhash64("row", F.lit(salt)), F.size(options)).cast("int"))

    def texts(values) -> Column:
        return F.array(*map(F.lit, values))

    def fill(sign: Column, i: Column) -> Column:
        draw = F.xxhash64("row", i)
        return (F.when(sign == "#", F.pmod(draw, F.lit(10)).cast("string"))
                .when(sign == "~", F.char(F.pmod(draw, F.lit(26)) + 97)).otherwise(sign))

    kinds = F.array(*[F.struct(F.lit(y).alias("label"), texts(words).alias("words"), texts(forms).alias("forms")) for y, words, forms in PHRASE_KINDS])
    drawn = spark.range(rows).select(F.col("id").alias("row"), F.get(kinds, (F.col("id") % len(PHRASE_KINDS)).cast("int")).alias("k"))
    form = F.array_join(F.transform(F.split(pick(F.col("k.forms"), 1), ""), fill), "")
    ends = texts((".", ", thanks", " and so on", "\nThe next line", " today.", ""))
    starts = texts(("", "Some words come first, then ", "It was late. ", "- "))
    return drawn.select("row", "k.label", F.concat(pick(starts, 2), pick(F.col("k.words"), 3), F.lit(" "), form, pick(ends, 4)).alias("body"))


@dataclass
class PiiModel:
    trees: GBTClassificationModel
    thresholds: dict[str, float]

    def probability(self, rows: DataFrame) -> DataFrame:
        """Add ``p``, the probability that a candidate is personal data."""
        features = F.coalesce("features", F.array(*[F.lit(0.0)] * len(FEATURES)))
        scored = self.trees.transform(rows.withColumn("vector", array_to_vector(features)))
        return scored.withColumn("p", vector_to_array("probability")[1])


def examples(located: DataFrame) -> DataFrame:
    """All candidates of the corpus and of made-up phrases to learn from (kind, features, label, kept_back, made_up, weight).

    Candidates that touch an exact span are personal data. Others are not, unless their
    form or the words before them speak for it; those are left out. Equal candidates
    are one row, with their number as weight.
    """
    def feature(name: str) -> Column:
        return F.get("features", F.lit(FEATURES.index(name))) > 0

    unclear = feature("calls") | feature("accounts") | feature("domain") | feature("spelt_at") | feature("leading_zero")
    loose = F.col("features").isNotNull()
    corpus = (located.where(loose & (F.col("touches") | ~unclear))
              .select("kind", "features", F.col("touches").cast("double").alias("label"), F.lit(False).alias("made_up"),
                      F.xxhash64("id", "version", "start", "end").alias("draw")))
    phrases = (_located(_matches(made_up_phrases(located.sparkSession))).where(loose)
               .select("kind", "features", F.greatest(F.col("touches").cast("double"), F.col("label").cast("double")).alias("label"),
                       F.lit(True).alias("made_up"), F.xxhash64("row", "start").alias("draw")))
    return (corpus.union(phrases).groupBy("kind", "features", "label", (F.pmod("draw", F.lit(4)) == 0).alias("kept_back"), "made_up")
            .agg(F.count("*").cast("double").alias("weight")))


def split_bins(rows: int) -> int:
    """How many bins a feature needs for the trees to take their split points from all rows.

    Spark ML takes them from a sample once there are more rows than 10,000 and the square of the bins.
    """
    return 32 if rows <= 10_000 else isqrt(rows - 1) + 1


def fit(located: DataFrame) -> PiiModel:
    """Learn from all candidates of the corpus and from made-up phrases, which keep their share however large the corpus is."""
    rows = stored(examples(located))  # read once for each level of each tree
    total = {r["made_up"]: r["weight"] for r in rows.groupBy("made_up").agg(F.sum("weight").alias("weight")).collect()}
    share = max(1.0, PHRASE_SHARE * total.get(False, 0.0) / total[True])
    rows = rows.withColumn("weight", F.col("weight") * F.when(F.col("made_up"), share).otherwise(1.0))
    known = rows.where("not kept_back").withColumn("vector", array_to_vector("features"))
    trees = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=12, maxDepth=5, maxBins=split_bins(known.count()), seed=5)
    model = PiiModel(trees.fit(known), {})
    curve = (model.probability(rows.where("kept_back")).groupBy("kind", F.floor(F.col("p") * 100).alias("p"))
             .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).orderBy(F.desc("p")).collect())
    for kind in GENERATORS:
        right = total = 0
        for r in (r for r in curve if r["kind"] == kind and r["p"] >= 50):
            right, total = right + r["right"], total + r["all"]
            if right >= PRECISION * total:
                model.thresholds[kind] = r["p"] / 100
    return model


def find_pii(docs: DataFrame) -> DataFrame:
    """Return (id, version, base, spans) for each row of ``docs`` (doc_id, text).

    Spans are structs (start, rank, end, kind) sorted by start, then kind. ``base``
    holds the exact formats; ``spans`` adds candidates that the trees accept and
    that touch no exact span. ``version`` is the 64-bit hash of the text. Null counts as empty; repeated rows
    give repeated results.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"),
                       F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("body"))
    located = _located(stored(_matches(rows)))
    model = fit(located)
    accepted = F.lit(False)
    for kind, threshold in model.thresholds.items():
        accepted |= (F.col("kind") == kind) & (F.col("p") >= threshold)
    span = F.struct("start", "rank", "end", "kind")
    return (model.probability(located).groupBy("row")
            .agg(F.first("id").alias("id"), F.first("version").alias("version"),
                 F.sort_array(F.collect_list(F.when(F.col("exact"), span))).alias("base"),
                 F.sort_array(F.collect_list(F.when(F.col("exact") | (accepted & ~F.col("touches")), span))).alias("spans"))
            .drop("row"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _joined(found: DataFrame) -> DataFrame:
    """For each text (id, version) its spans, overlapping ones as one under the kind that begins first."""
    spans = found.where("size(spans) > 0").dropDuplicates(["id", "version"]).select("id", "version", F.explode("spans").alias("s"))
    order = Window.partitionBy("id", "version").orderBy("s")
    covered = F.max("s.end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", F.coalesce(F.col("s.start") >= covered, F.lit(True)).cast("int"))
    spans = spans.withColumn("number", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = spans.groupBy("id", "version", "number").agg(F.min("s").alias("s"), F.max("s.end").alias("end"))
    return whole.groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("s.start", "end", "s.kind"))).alias("spans"))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with each span of personal data replaced by its kind, as in [EMAIL].

    Overlapping spans are masked as one, under the kind that begins first. All rows and
    columns stay; n_chars, if present, follows the text. Null texts stay null.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"), F.struct("*").alias("row"))
    same = F.col("r.id").eqNullSafe(F.col("h.id")) & (F.col("r.version") == F.col("h.version"))
    blocks = F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{1 << BLOCK_BITS}}}+"), F.lit(0))
    rows = rows.alias("r").join(_joined(find_pii(docs)).alias("h"), same, "left").select(
        "row", "spans", F.when(F.col("spans").isNotNull(), blocks).alias("blocks"))

    def part(start: Column, end: Column) -> Column:
        first = F.shiftright(start, BLOCK_BITS)
        held = F.slice("blocks", first + 1, F.shiftright(end, BLOCK_BITS) - first + 1)
        return F.substring(F.array_join(held, ""), start - F.shiftleft(first, BLOCK_BITS) + 1, end - start)

    def piece(s: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("spans", i - 1)["end"]).otherwise(0)
        return F.concat(part(before, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))

    rest = part(F.element_at("spans", -1)["end"], F.length("row.text"))
    masked = F.concat(F.array_join(F.transform("spans", piece), ""), rest)
    return with_texts(rows.select("row", F.col("spans").isNull().alias("same"),
                                  F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(masked).alias("text")), docs.columns)
