"""Request and response tables for model-written annotations and reviews.

The remote model call itself is outside Spark; these operators build the
request payloads and parse the stored responses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def review_score(response: Column | str, marker: str = "SCORE") -> Column:
    """Score in a review text: the last line holding ``marker`` (case
    sensitive) and at least one ASCII digit; its digits joined in order and
    cut to three. '75/100' gives 751 and '64.5' gives 645; none gives null."""
    text = F.col(response) if isinstance(response, str) else response
    lines = F.split(text, "\n")
    marked = F.filter(lines, lambda ln: ln.contains(marker) & ln.rlike("[0-9]"))
    last = F.element_at(marked, -1)
    digits = F.substring(F.regexp_replace(last, "[^0-9]", ""), 1, 3)
    return F.when(F.size(marked) > 0, digits.cast("int"))


def review_scores(reviews: DataFrame) -> DataFrame:
    """Parsed score per review and a flag for values outside 0-100."""
    score = review_score("response")
    return (reviews.withColumn("score", score)
            .withColumn("flagged", F.coalesce((F.col("score") < 0) | (F.col("score") > 100), F.lit(False)))
            .select("review_id", "ticker", "review_date", "model", "persona", "score", "flagged"))


def json_history(df: DataFrame, by: Sequence[str], order: str, fields: dict[str, Column], last_n: int,
                 out: str = "history") -> DataFrame:
    """A JSON array of the last ``last_n`` rows of each group in ascending
    ``order``. Spark turns ``row_number <= n`` into a per-group limit, so
    a group never holds more than ``last_n`` rows in memory."""
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    recent = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= last_n)
    items = F.struct(F.col(order).alias("_k"), F.struct(*[c.alias(k) for k, c in fields.items()]).alias("_v"))
    grouped = recent.groupBy(*by).agg(F.sort_array(F.collect_list(items)).alias("_items"))
    return grouped.select(*by, F.size("_items").alias("n_days"),
                          F.to_json(F.transform("_items", lambda e: e["_v"])).alias(out))


ANNOTATION_SCHEMA = T.StructType([
    T.StructField("framing", T.StringType()),
    T.StructField("blame_target", T.StringType()),
    T.StructField("stance_strength", T.IntegerType()),
    T.StructField("mutuality_tone", T.IntegerType()),
    T.StructField("subtle_hedging", T.StringType()),
])


def parse_annotations(responses: DataFrame, text: str = "response", schema: T.StructType = ANNOTATION_SCHEMA,
                      stance_field: str = "stance_strength") -> DataFrame:
    """Parse what stands between the first '{' and the last '}' of each
    response, which must be one JSON object; a number may be written as
    text. ``valid`` needs every schema key present and a stance in 1-5;
    without an object the raw text is kept in ``raw``."""
    body = F.regexp_extract(F.col(text), r"(?s)(\{.*\})", 1)
    has_obj = body != ""
    # As an array, so that a second object is seen and not passed over.
    as_text = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    parsed = F.from_json(F.when(has_obj, F.concat(F.lit("["), body, F.lit("]"))), as_text, {"mode": "PERMISSIVE"})
    out = responses.withColumns({"_all": parsed, "_keys": F.when(has_obj, F.json_object_keys(body))})
    one = F.when(F.size("_all") == 1, F.col("_all")[0])
    cols = {f.name: one[f.name].try_cast(f.dataType) for f in schema.fields}
    present = F.forall(F.array(*[F.lit(f.name) for f in schema.fields]),
                       lambda k: F.coalesce(F.array_contains(F.col("_keys"), k), F.lit(False)))
    cols["valid"] = F.coalesce(has_obj & present & cols[stance_field].between(1, 5), F.lit(False))
    cols["raw"] = F.when(~has_obj, F.col(text))
    return out.withColumns(cols).drop("_all", "_keys")


def annotation_agreement(scores: DataFrame, annotations: DataFrame, rule: str = "rate", tone: str = "mutuality_tone",
                         rule_at: float = 5.0, tone_at: int = 4, keys: Sequence[str] = ("source", "url")) -> DataFrame:
    """Per document, whether the rule-based level (``rule`` at least
    ``rule_at``) agrees with the annotated tone (``tone`` at least
    ``tone_at``). Only valid annotations count; a document without one
    keeps a null verdict, as does one whose annotations disagree on the
    tone. ``review`` flags the disagreements, and
    ``source_agreement`` is the share of agreeing documents of the source
    (2 dp) among those with both judgements."""
    ann = annotations.filter(F.col("valid")).select(*keys, F.col(tone).alias("tone"))
    ann = ann.groupBy(*keys).agg(F.min("tone").alias("tone"), F.max("tone").alias("_tone_max"))
    ann = ann.withColumn("tone", F.when(F.col("tone") == F.col("_tone_max"), F.col("tone"))).drop("_tone_max")
    joined = scores.select(*keys, F.col(rule).alias("rule_level")).join(ann, list(keys), "left")
    rule_high = F.col("rule_level") >= F.lit(rule_at)
    tone_high = F.col("tone") >= F.lit(tone_at)
    out = joined.withColumns({"rule_high": rule_high, "tone_high": tone_high})
    out = out.withColumn("agrees", F.col("rule_high") == F.col("tone_high"))
    per_source = out.groupBy(keys[0]).agg(F.round(F.avg(F.col("agrees").cast("int")), 2).alias("source_agreement"))
    return out.withColumn("review", F.coalesce(~F.col("agrees"), F.lit(False))).join(per_source, keys[0], "left")
