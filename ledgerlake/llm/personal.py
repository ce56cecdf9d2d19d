"""Personal data in texts: exact patterns, and boosted trees over looser candidates.

Everything runs as DataFrame expressions. Four exact patterns with checks
(length, ranges, check digits) give the base spans. Four loose patterns propose further spans, such
as numbers without a country sign or addresses with spelled-out signs. Gradient-boosted trees judge these by
format and context. Nobody has labelled them, so the trees learn from confirmed spans, rewritten in their place in the
text: into loose forms that mean the same, and into look-alikes such as dates and parts of codes. A threshold for
each kind is set on rewritten spans kept from training.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlake.llm.storage import stored

#: Kinds in their order within equal starts. Possessive loops keep matching linear on long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Text without these characters can't hold a match.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+(?:(?:@| @ | ?[(\[{] ?(?:at|@) ?[)\]}] ?)[a-z0-9-]{1,63}"
             r"(?:(?:\.| \. | ?[(\[{] ?(?:dot|\.) ?[)\]}] ?)[a-z0-9-]{1,63}){1,4}| at [a-z0-9-]{1,63}(?: dot [a-z0-9-]{1,63}){1,4})",
    "ip": r"(?i)(?<![0-9])[0-9]{1,3}(?:(?:\.| \. | ?[(\[{] ?(?:dot|\.) ?[)\]}] ?| dot )[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:(?: ?[./_-] ?| {1,3})?[0-9]){11,18}(?![0-9])",
    "phone": r"(?<![0-9])(?<![0-9][ .-])[+(]{0,2}[0-9](?:(?:[ .-]|\) ?| ?\(| - )?[0-9]){8,14}(?![ .-]?[0-9])",
}
HINTS = r"(?i)\b(tel|phone|call|fax|mobile|mail|contact|reach|write)\b"
#: Features that count matches of a pattern in a candidate, and ones that tell whether a column matches.
COUNTS = {"digits": "[0-9]", "letters": "[A-Za-z]", "signs": "[^A-Za-z0-9]", "groups": "[0-9]+", "points": r"\."}
FLAGS = {"opens": ("match", r"^[+(0]"), "spelled": ("match", r"(?i)[(\[{] ?(at|dot|@|\.)"),
         "dated": ("match", r"^(19|20)[0-9]{2}[-. ]?[01][0-9][-. ]?[0-3][0-9]"), "hint": ("before", HINTS),
         "before_letter": ("before", r"[\p{L}_]$"), "after_letter": ("after", r"[\p{L}_]")}
FEATURES = ["length", *COUNTS, *FLAGS, "first_group", "last_part", "rank"]
SPAN = "struct<start:int,rank:int,stop:int,kind:string>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """The check that a match of an exact pattern must pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        plain = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(plain, lambda part: F.when(F.length(part) <= 3, part.cast("int") <= 255).otherwise(False))
    count = F.length(digits(match))
    return count.between(12, 19) & passes_luhn(digits(match)) if kind == "card" else count.between(9, 15)


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, stop, match), in code points; the end is exclusive."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,stop:int,match:string>>)").alias("found"))

    def extend(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        return F.struct(stop.alias("at"), F.when(pair["match"].isNull(), state["found"]).otherwise(F.concat(
            state["found"], F.array(F.struct(start.alias("start"), stop.alias("stop"), pair["match"].alias("match"))))).alias("found"))

    return F.aggregate(pairs, empty, extend, lambda state: state["found"])


def matches(text: Column, pattern: str, possible: Column) -> Column:
    """:func:`located` where the text may match at all; else an empty array."""
    none = F.expr("cast(array() as array<struct<start:int,stop:int,match:string>>)")
    return F.when(possible & F.regexp_like(text, F.lit(pattern)), located(text, pattern)).otherwise(none)


def confirmed(kind: str) -> Column:
    """The exact matches of a kind that pass its check."""
    return F.filter(f"exact_{kind}", lambda m: is_valid(kind, m["match"]))


def proposed(kind: str) -> Column:
    """The loose matches of a kind that pass its check and lie beside all base spans."""
    return F.filter(f"loose_{kind}", lambda m: is_meant(kind, m["match"]) & ~F.exists(
        "base", lambda b: (b["start"] < m["stop"]) & (b["stop"] > m["start"])))


def valid_spans(kind: str) -> Column:
    """The exact matches of a kind that pass its check, as spans."""
    rank = list(PATTERNS).index(kind)
    return F.transform(confirmed(kind), lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["stop"].alias("stop"), F.lit(kind).alias("kind")))


def in_context(found: Column, kind: str) -> Column:
    """Matches of a kind with up to 24 characters before and one after."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), m["stop"].alias("stop"), m["match"].alias("match"), F.lit(kind).alias("kind"),
        F.substring(F.col("text"), F.greatest(m["start"] - 23, F.lit(1)), F.least(m["start"], F.lit(24))).alias("before"),
        F.substring(F.col("text"), m["stop"] + 1, F.lit(1)).alias("after")))


def candidates(docs: DataFrame) -> DataFrame:
    """Base spans of each document; these again, and loose matches beside them, with the text around them."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    numbers = F.regexp_like("text", F.lit("[0-9]"))
    possible = lambda kind: numbers if kind != "email" else F.lit(True)
    exact = {k: matches(F.col("text"), p, possible(k) & F.contains("text", F.lit(NEEDED[k]))) for k, p in PATTERNS.items()}
    rows = rows.select("*", *[m.alias(f"exact_{k}") for k, m in exact.items()],
                       *[matches(F.col("text"), p, possible(k)).alias(f"loose_{k}") for k, p in LOOSE.items()])
    rows = rows.select("*", F.array_sort(F.concat(*[valid_spans(kind) for kind in PATTERNS])).alias("base"))
    return rows.select("doc_id", "base", F.concat(*[in_context(confirmed(k), k) for k in PATTERNS]).alias("confirmed"),
                       F.concat(*[in_context(proposed(k), k) for k in LOOSE]).alias("loose"))


def is_meant(kind: str, match: Column) -> Column:
    """Whether a loose match passes the check of its kind once it is written in the exact form."""
    if kind == "email":
        return F.regexp_like(match, F.lit(r"[^A-Za-z0-9-][A-Za-z]{2,}$"))
    return is_valid(kind, F.regexp_replace(match, "[^0-9]+", ".") if kind == "ip" else match)


def rewritten(kind: str, match: Column) -> list[tuple[int, str, Column, str]]:
    """A confirmed span in other forms: (1 if it still means the same, text put before, new form, text put after)."""
    number = digits(match)
    part = lambda start, size: F.substring(number, start, size)
    swap = lambda pattern, by: F.regexp_replace(match, pattern, by)
    if kind == "email":
        forms = []
        for address in (match, swap(r"\.?[0-9]+", "")):  # names and hosts with and without digits
            name, host = F.substring_index(address, "@", 1), F.substring_index(address, "@", -1)
            spelled = lambda at, dot: F.concat(name, F.lit(at), F.regexp_replace(host, r"\.", dot))
            prose = F.concat(name, F.lit(" at "), F.substring_index(host, ".", 1), F.lit(" dot "), F.substring(F.regexp_replace(host, "[^A-Za-z]", ""), 1, 5))
            forms += [(1, "", spelled(" (at) ", " (dot) "), ""), (1, "", spelled("[at]", "[dot]"), ""), (1, "", spelled(" @ ", " . "), ""),
                      (1, "", spelled(" at ", " dot "), ""), (1, "", spelled("[at]", "."), ""), (0, "", prose, ""),
                      (0, "", spelled(" (at) ", " (dot) "), "_"), (0, "", spelled("[at]", "."), "_")]
        return forms
    if kind == "ip":
        small = F.concat_ws(" . ", *[part(k, 1) for k in (1, 2, 3, 4)])
        return [(1, "", swap(r"\.", "[.]"), ""), (1, "", swap(r"\.", " (dot) "), ""), (1, "", swap(r"\.", " . "), ""), (1, "", swap(r"\.", " dot "), ""),
                (0, "", small, ""), (0, "v", swap(r"\.", " . "), ""), (0, "x", swap(r"\.", "[.]"), ""), (0, "", swap(r"\.", "[.]"), "x")]
    if kind == "card":
        fours = lambda sign: F.regexp_replace(number, "([0-9]{4})(?=[0-9])", f"$1{sign}")
        pairs = lambda sign: F.regexp_replace(number, "([0-9]{2})(?=[0-9])", f"$1{sign}")
        return [(1, "", fours("."), ""), (1, "", fours("/"), ""), (1, "", fours(" - "), ""), (1, "", fours("  "), ""),
                (0, "", F.regexp_replace(number, "^([0-9]{1,3})", "$1."), ""), (0, "", pairs("."), ""), (0, "", pairs("/"), ""), (0, "a", fours("."), "")]
    national = F.regexp_replace(swap(r"^\+[0-9]{1,3}[ .-]*", ""), "^[(]?0?", "")
    area = F.concat(F.lit("0"), F.substring(digits(national), 1, 3))
    time = F.concat(F.lit("20"), part(1, 2), F.lit("-0"), part(3, 1), F.lit("-1"), part(4, 1), F.lit(" 1"), part(5, 1), F.lit(".3"), part(6, 1))
    return [(1, "", swap(r"^\+", ""), ""), (1, "", swap(r"^\+", "00"), ""), (1, "", swap(r"^\+[0-9]{1,3}[ .-]+", ""), ""),
            (1, "", F.concat(area, F.lit(" "), F.substring(digits(national), 4, 15)), ""), (1, "phone ", number, ""),
            (1, "", F.regexp_replace(digits(national), "^([0-9]{3})([0-9]{3})", "$1-$2-"), ""),
            (1, "", F.concat(F.lit("00"), F.regexp_replace(swap(r"^\+", ""), "[^0-9]+", " ")), ""),
            (0, "", number, ""), (0, "f", number, ""), (0, "", number, "b"), (0, "", time, ""), (0, "", F.regexp_replace(time, "[-.]", ""), ""),
            (0, "", F.concat(part(1, 1), F.lit("."), F.substring(number, 2, 15)), "")]


def examples(found: DataFrame) -> DataFrame:
    """Rewritten forms of all confirmed spans, each with its label."""
    rows = found.select("doc_id", F.explode("confirmed").alias("c")).select("doc_id", "c.*")
    forms = F.lit(None)
    for kind in PATTERNS:
        made = F.array(*[F.struct(F.lit(float(label)).alias("label"), F.concat("before", F.lit(lead)).alias("before"), text.alias("match"),
                                  (F.lit(trail) if trail else F.col("after")).alias("after"))
                         for label, lead, text, trail in rewritten(kind, F.col("match"))])
        whole = F.lit(f"^(?:{LOOSE[kind]})$")  # only what the loose pattern would propose
        made = F.filter(made, lambda m: F.regexp_like(m["match"], whole))
        forms = F.when(F.col("kind") == kind, made).otherwise(forms)
    return rows.select("doc_id", "start", "stop", "kind", F.explode(forms).alias("form")).select("doc_id", "start", "stop", "kind", "form.*")


def described(rows: DataFrame) -> DataFrame:
    """Candidates with their features in place of their text."""
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")) - 1
    features = {"length": F.length("match"), **{name: F.regexp_count("match", F.lit(p)) for name, p in COUNTS.items()},
                **{name: F.regexp_like(column, F.lit(p)) for name, (column, p) in FLAGS.items()},
                "first_group": F.length(F.regexp_extract("match", "[0-9]+", 0)),
                "last_part": F.length(F.regexp_extract("match", "[A-Za-z0-9]+$", 0)), "rank": rank}
    return rows.select(*[c for c in rows.columns if c not in ("match", "before", "after")],
                       *[column.cast("double").alias(name) for name, column in features.items()])


def counted_examples(found: DataFrame) -> DataFrame:
    """The examples by their features, with the number of ``rows`` that look the same, and whether they are ``held`` from training."""
    held = F.pmod(F.xxhash64("start", "doc_id"), F.lit(5)) == 0
    return described(examples(found)).groupBy("kind", "label", held.alias("held"), *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("rows"))


def judged(found: DataFrame, precision: float, trees: int) -> DataFrame | None:
    """Loose candidates that boosted trees accept; None if there is nothing to learn from.

    The trees see each distinct set of features once, weighted by its number of examples.
    The threshold of a kind is the lowest at which at least ``precision`` of its held-out examples above it are
    right. Kinds without a confirmed span to learn from get no further spans.
    """
    known = stored(counted_examples(found), "examples")
    if known.where("not held").select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = known.where("not held").coalesce(found.sparkSession.sparkContext.defaultParallelism)
    model = GBTClassifier(maxIter=trees, maxDepth=5, seed=7, labelCol="label", weightCol="rows").fit(assembler.transform(learned))
    scored = lambda rows: model.transform(assembler.transform(rows)).withColumn("chance", vector_to_array("probability")[1])
    steps = scored(known.where("held")).groupBy("kind", F.floor(F.col("chance") * 100).alias("step")).agg(
        F.sum("rows").alias("rows"), F.sum(F.col("label") * F.col("rows")).alias("right")).orderBy(F.desc("step")).collect()  # 101 rows a kind at most
    accepted = F.lit(False)
    for kind in LOOSE:
        threshold, total, right = None, 0, 0
        for step in (s for s in steps if s["kind"] == kind):
            total, right = total + step["rows"], right + step["right"]
            if right >= precision * total:
                threshold = step["step"] / 100
        if threshold is not None:
            accepted |= (F.col("kind") == kind) & (F.col("chance") >= threshold)
    loose = found.where(F.size("loose") > 0).select("doc_id", F.explode("loose").alias("c")).select("doc_id", "c.*")
    return scored(described(loose)).where(accepted).select("doc_id", "start", F.col("rank").cast("int").alias("rank"), "stop", "kind")


def find_personal_data(docs: DataFrame, precision: float = 0.98, trees: int = 8) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (base and accepted candidates) of each row of ``docs`` (doc_id, text).

    Spans are (start, rank, stop, kind), ordered by start and kind, in code points. NULL and empty texts have none. Rows
    that share an id share the added spans. Of accepted candidates that overlap, the first kind stays.
    """
    found = stored(candidates(docs), "personal-data")
    more = judged(found, precision, trees)
    if more is None:
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    more = more.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "rank", "stop", "kind").cast(SPAN)).alias("more"))
    beaten = lambda m: F.exists("more", lambda o: (o["rank"] < m["rank"]) & (o["start"] < m["stop"]) & (o["stop"] > m["start"]))
    more = more.select("id", F.filter("more", lambda m: ~beaten(m)).alias("more"))
    return found.join(more, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.expr(f"cast(array() as array<{SPAN}>)")))).alias("spans"))


def count_kind(kind: str) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """For each document: how many spans of each kind it has, and where they are."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    listed = lambda column: F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))
    counts = [count_kind(k) for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
