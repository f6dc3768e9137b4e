"""Paper messages on a topic: one UTF-8 JSON object per message.

Decoding happens in the JVM with the variant JSON parser, which tells a JSON
object with a string id apart from arrays, numbers, cut-off text and invalid
UTF-8 without a Python stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paperlake.schemas import PAPER_FIELDS


def _parsed(value_col: str = "value") -> tuple[Column, Column]:
    text = F.col(value_col).cast("string")
    utf8 = F.coalesce(F.expr(f"is_valid_utf8(cast(`{value_col}` as string))"), F.lit(False))
    # The parser stops after the first value. A text that is one value and nothing more parses
    # both as the only item of an array and as one of two fields.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')))
    variant = F.when(utf8 & alone, F.try_variant_get(field, "$.v", "variant"))
    return variant, utf8


def decode_messages(messages: DataFrame, value_col: str = "value", keep=("seq", "topic", "ts")) -> DataFrame:
    """One row per message with the seven paper fields and ``error``.

    Valid means UTF-8 and a JSON object whose ``id`` is a non-empty string;
    otherwise every paper field is null and ``error`` is 'invalid'.
    """
    variant, _ = _parsed(value_col)
    with_variant = messages.select(*keep, variant.alias("_v"))
    is_object = F.schema_of_variant(F.col("_v")).startswith("OBJECT")
    id_value = F.try_variant_get(F.col("_v"), "$.id", "string")
    id_is_string = F.schema_of_variant(F.variant_get(F.col("_v"), "$.id", "variant")) == F.lit("STRING")
    valid = F.coalesce(is_object & id_is_string & (F.length(id_value) > 0), F.lit(False))
    fields = [F.when(valid, F.try_variant_get(F.col("_v"), f"$.{name}", "string")).alias(name)
              for name in PAPER_FIELDS]
    return with_variant.select(*keep, *fields, F.when(~valid, F.lit("invalid")).alias("error"))


def valid_papers(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Decoded valid messages (optionally of one topic) with their ``seq``."""
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    return decode_messages(messages).filter(F.col("error").isNull()).drop("error")


def quarantine(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages that do not decode, with their raw bytes, for a quarantine table."""
    decoded = decode_messages(messages, value_col, keep=("seq", "topic", "ts", value_col))
    return decoded.filter(F.col("error").isNotNull()).select("seq", "topic", "ts", value_col, "error")


def first_per_id(papers: DataFrame, seq_col: str = "seq") -> DataFrame:
    """The message with the smallest ``seq`` per id; later copies are ignored."""
    row = F.struct(*papers.columns)
    return papers.groupBy("id").agg(F.min_by(row, F.col(seq_col)).alias("_row")).select("_row.*")


def encode_messages(papers: DataFrame) -> DataFrame:
    """One UTF-8 JSON message per paper row, with explicit nulls and yyyy-MM-dd dates."""
    fields = []
    for name in PAPER_FIELDS:
        c = F.col(name)
        if name in ("submitted",) and dict(papers.dtypes).get(name) == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        fields.append(c.cast("string").alias(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return papers.select("id", F.encode(value, "UTF-8").alias("value"))


def topic_messages(papers: DataFrame, first_seq: int, topic: str) -> DataFrame:
    """Papers as topic rows (seq, topic, ts, value), offsets from ``first_seq`` on in row order.

    Offsets are increasing in the order of ``papers`` (sort it first) but not
    necessarily contiguous; ``ts`` is the append time.
    """
    return encode_messages(papers).select(
        (F.lit(first_seq) + F.monotonically_increasing_id()).alias("seq"), F.lit(topic).alias("topic"),
        F.current_timestamp().alias("ts"), "value")


def publish(papers: DataFrame, topic_path: str, topic: str) -> int:
    """Appends one message per row of ``papers`` to a topic stored as Parquet, after its last offset; returns their number."""
    try:
        last = papers.sparkSession.read.parquet(topic_path).agg(F.max("seq")).first()[0] or 0
    except AnalysisException:
        last = 0
    messages = topic_messages(papers, last + 1, topic)
    counted = Observation()
    messages.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(topic_path)
    return counted.get["n"]
