"""Find personal data and credentials in texts with Spark's own functions only.

Fixed patterns with checks (card numbers by the Luhn sum, for instance) find e-mail
addresses, IP addresses, card and phone numbers.  Wider generators propose further spans,
which may overlap, and boosted trees judge them by their format and the words before them.
The trees learn from all spans that the checks or a keyword such as "password" make certain.
Each half of these, judged by trees that the other half taught, sets the lowest threshold that
is precise enough.  The trained trees
become one SQL expression, so texts are searched in a single pass without a shuffle.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"
# Possessive quantifiers and the look-behinds only save time: they give the same matches as
# the plain patterns, without trying each character of a long word as a start.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NUMBERS = r"(?<![0-9])\(?[0-9][0-9() ./-]{6,}[0-9]"
TOKENS = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{12,}+"
NUMBERED = TOKENS.replace("{12,}", "{6,}")
KEYWORD = r"(?i)(?:password|passwd|token|secret|key)\s*[:=]?\s*[\"']?$"
# A name that ends in "key", such as "hockey", is no credential keyword.
ASSIGNED = (r"(?i)(?:password|passwd|token|secret|(?:api|access|auth|private|secret|(?<![a-z]))key)"
            r"[\"']?\s*+[:=]\s*+")
ASSIGNMENT = ASSIGNED + r"""(?:"[^"\n]++(?=")|'[^'\n]++(?=')|["']?(?![:=])[^\s"']*[^\s"'.,;])"""
# Words without digits; those that follow a credential keyword are left out where a text holds one.
PLAIN = r"(?<![A-Za-z0-9_+/=-])[A-Za-z_+/=-]{6,}+(?![0-9])"
HOLDS_KEYWORD = "(?i)password|passwd|token|secret|key"
PLAIN_APART = r"(?<!(?i:password|passwd|token|secret|key)\s{0,9}[:=]?\s{0,9}[\"']?)" + PLAIN
AROUND_EMAIL = r"(?<![A-Za-z0-9._%+/=-])[A-Za-z0-9._%+/=-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++[A-Za-z0-9_+/=-]*+"
FEATURES = {
    "size": "length({v})", "digits": "regexp_count({v}, '[0-9]')", "capitals": "regexp_count({v}, '[A-Z]')",
    "small": "regexp_count({v}, '[a-z]')", "marks": "regexp_count({v}, '[ ()./-]')",
    "equals": "regexp_count({v}, '=')", "changes": "regexp_count({v}, '[0-9][A-Za-z]|[A-Za-z][0-9]')",
}


def found(text: Column, pattern: str, kind: int) -> Column:
    """All matches of a pattern with their places in code points, end exclusive."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda v, gap: F.struct(gap.alias("gap"), v.alias("v")))

    def append(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
        return F.concat(done, F.array(F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(pair["v"])).alias("end"), pair["v"].alias("value"))))

    return F.when(F.size(matches) > 0, F.aggregate(pairs, F.array().cast(SPAN), append)).otherwise(F.array().cast(SPAN))


def valid(span: Column) -> Column:
    """Whether a match of a fixed pattern passes its kind's check."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    n = F.length(digits)
    doubled = lambda i: F.substring(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
    luhn = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
    parts = F.transform(F.split(span["value"], r"\."), lambda part: F.ltrim(part, F.lit("0")))
    return (F.when(span["kind"] == 0, True)
            .when(span["kind"] == 1, F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))
            .when(span["kind"] == 2, n.between(14, 19) & F.when(n.between(14, 19), luhn % 10 == 0).otherwise(False))
            .otherwise(n.between(10, 15)))


def with_certain_spans(docs: DataFrame) -> DataFrame:
    """Add ``body`` (the text, null as empty) and ``certain``, the checked spans in order."""
    body = docs.withColumn("body", F.coalesce("text", F.lit("")))
    marks = {"email": F.contains("body", F.lit("@")), "phone": F.contains("body", F.lit("+")),
             "ip": F.col("body").rlike("[0-9]"), "card": F.col("body").rlike("[0-9]")}
    spans = [F.filter(F.when(marks[kind], found(F.col("body"), PATTERNS[kind], KINDS.index(kind)))
                      .otherwise(F.array().cast(SPAN)), valid) for kind in PATTERNS]
    return body.withColumn("certain", F.array_sort(F.concat(*spans)))


def proposals(text: Column, patterns: list[str]) -> Column:
    """Spans of the wide generators with the 20 characters before each."""
    spans = F.concat(*[found(text, p, KINDS.index("secret")) for p in patterns])
    return F.transform(spans, lambda s: F.struct(
        s["start"], s["kind"], s["end"], s["value"],
        F.substring(text, F.greatest(s["start"] - 19, F.lit(1)), F.least(s["start"], F.lit(20))).alias("before")))


def assigned_values(text: Column) -> Column:
    """Whatever is assigned to a credential keyword, as in ``password: ...``, without quotes."""
    value = lambda s: F.regexp_replace(s["value"], ASSIGNED.replace("(?i)", "(?i)^") + "[\"']?", "")
    spans = F.when(text.rlike(ASSIGNED), found(text, ASSIGNMENT, KINDS.index("secret"))).otherwise(F.array().cast(SPAN))
    return F.transform(spans, lambda s: F.struct(
        (s["end"] - F.length(value(s))).alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), value(s).alias("value")))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def tree_sql(node, features: list[str]) -> str:
    """A decision tree as SQL, given the SQL of each feature."""
    if node.getClass().getSimpleName() == "LeafNode":
        return f"{node.prediction()}D"
    test = f"{features[node.split().featureIndex()]} <= {node.split().threshold()}D"
    return f"CASE WHEN {test} THEN {tree_sql(node.leftChild(), features)} ELSE {tree_sql(node.rightChild(), features)} END"


def examples(docs: DataFrame) -> DataFrame:
    """Count every example and counter-example of private data in the texts: ``value, private, n``.

    Certain spans and tokens after a credential keyword are examples of private data; plain
    words and short numbers are counter-examples; whatever lies between teaches nothing.
    """
    body = F.col("body")
    private = lambda s: overlaps(s, F.col("certain")) | F.rlike(s["before"], F.lit(KEYWORD))
    judged = F.transform(proposals(body, [NUMBERS, NUMBERED]), lambda s: F.struct(s["value"], private(s).alias("private")))
    telling = F.filter(judged, lambda s: F.when(s["private"], F.regexp_count(s["value"], F.lit("[0-9]")) > 3)
                       .otherwise(F.rlike(s["value"], F.lit("^[0-9]{1,8}$"))))
    # Words without digits abound, so they are read without their places.
    apart = F.when(body.contains("@"), F.regexp_replace(body, AROUND_EMAIL, "@")).otherwise(body)
    words = F.when(body.rlike(HOLDS_KEYWORD), F.regexp_extract_all(apart, F.lit(PLAIN_APART), F.lit(0))).otherwise(
        F.regexp_extract_all(apart, F.lit(PLAIN), F.lit(0)))
    plain = F.transform(words, lambda v: F.struct(v.alias("value"), F.lit(False).alias("private")))
    found_in = with_certain_spans(docs.select("text")).select(F.concat(F.when(body.rlike("[0-9]"), telling).otherwise(F.array()), plain).alias("all"))
    return found_in.select(F.explode("all").alias("s")).groupBy("s.value", "s.private").agg(F.count("*").alias("n"))


def learn_trees(table: DataFrame) -> Callable[[list[str]], str]:
    """Boosted trees as SQL for the odds of being private, given the SQL of each feature."""
    # Spark chooses the places to split at from at least the square of ``maxBins`` rows: here, from all of them.
    bins = max(32, math.isqrt(table.count()) + 1)
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=bins, seed=1, weightCol="weight").fit(table)
    return lambda features: " + ".join(f"{weight}D * ({tree_sql(tree._call_java('rootNode'), features)})"
                                       for weight, tree in zip(model.treeWeights, model.trees))


def learn_judgement(docs: DataFrame, precision: float = 0.99) -> str:
    """Train the trees on the examples of all documents, counted by their features.

    All examples teach the trees, and all count for the threshold, each judged by trees that
    haven't seen it.  Returns the test as SQL over a column ``value``.  It is false for every
    value when a sort of example is missing or no threshold is precise enough.
    """
    weight = F.when(F.col("private") | F.col("value").rlike("[0-9]"), F.col("n")).otherwise(F.col("n") / 50)  # plain words abound
    features = [F.expr(sql.format(v="value")).cast("double").alias(name) for name, sql in FEATURES.items()]
    counted = (examples(docs).select(*features, F.col("private").cast("int").alias("label"),
                                     F.pmod(F.xxhash64("value"), F.lit(2)).alias("half"), weight.alias("weight"))
               .groupBy(*FEATURES, "label", "half").agg(F.sum("weight").alias("weight")))
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counted).persist()
    sorts = {r["half"]: r["sorts"] for r in table.groupBy("half").agg(F.count_distinct("label").alias("sorts")).collect()}
    judged = [table.where(F.col("half") == half).withColumn("odds", F.round(F.expr(learn_trees(table.where(F.col("half") != half))(list(FEATURES))), 2))
              for half in (0, 1) if sorts.get(1 - half) == 2]
    if not judged:
        table.unpersist()
        return "false"
    odds = learn_trees(table)
    scored = functools.reduce(DataFrame.union, judged).groupBy("odds").agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).orderBy(F.desc("odds")).collect()
    table.unpersist()
    threshold, right, total = float("inf"), 0, 0
    for row in scored:
        right, total = right + row["right"], total + row["all"]
        if right >= precision * total:
            threshold = row["odds"] - 0.005
    return "false" if threshold == float("inf") else f"({odds([sql.format(v='value') for sql in FEATURES.values()])}) >= {threshold}D"


def private_spans(docs: DataFrame) -> DataFrame:
    """Add to every row ``body``, ``certain`` and ``spans``, all of them in order of place.

    A null text counts as empty and holds nothing.  A value assigned to a credential keyword is
    private whatever its form, as passwords may be plain words.  It and the spans of the trees
    never overlap certain ones.  Rows are judged alone: repeated rows repeat their result.
    """
    judgement = learn_judgement(docs)
    base = with_certain_spans(docs).withColumn("assigned", assigned_values(F.col("body")))
    # A long bare number is a card number or nothing, which its check has decided.
    judged = F.expr("filter(proposed, s -> (s.value rlike '[A-Za-z]' OR regexp_count(s.value, '[0-9]') < 14) AND "
                    f"(s.before rlike {sql_text(KEYWORD)} AND s.value rlike '[0-9]' "
                    f"OR {judgement.replace('(value,', '(s.value,').replace('(value)', '(s.value)')}))")
    proposed = F.when(F.col("body").rlike("[0-9]"), proposals(F.col("body"), [NUMBERS, TOKENS]))
    likely = F.concat(F.transform(judged, lambda s: F.struct(s["start"], s["kind"], s["end"], s["value"])), "assigned")
    inside = lambda s: F.exists("likely", lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"])
                                & (s["end"] - s["start"] < o["end"] - o["start"]))
    more = F.transform(F.filter("likely", lambda s: ~overlaps(s, F.col("certain")) & ~inside(s)),
                       lambda s: F.struct(s["start"], s["kind"], s["end"], s["value"]))
    return (base.withColumn("proposed", F.coalesce(proposed, F.array())).withColumn("likely", likely)
            .withColumn("spans", F.array_sort(F.array_union("certain", more)))
            .drop("assigned", "proposed", "likely"))


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns with private data replaced by its kind, as in ``[EMAIL]``.

    Spans that touch or overlap the one before share its replacement; null texts stay null.
    """
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(done: Column, span: Column) -> Column:
        between = F.substring(F.col("body"), done["at"] + 1, span["start"] - done["at"])
        written = F.when(span["start"] >= done["at"], F.concat(done["out"], between, F.get(names, span["kind"]))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), written.alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring(F.col("body"), done["at"] + 1, F.length("body"))))
    others = [c for c in docs.columns if c != "text"]  # out of the way of the columns added here
    held = private_spans(docs.select("text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("others")))
    text = F.when(F.col("text").isNotNull() & (F.size("spans") > 0), clean).otherwise(F.col("text"))
    return held.select(*[text.alias("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the private data in every document."""
    docs = private_spans(read_table(spark, folder, "documents", columns=["doc_id", "text"]))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return docs.select("doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS],
                       F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans"))
