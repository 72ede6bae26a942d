"""Finding secrets in every version of every file, scanning each content once.

Texts are addressed by their SHA-256.  A ledger table records, for each pair
of content and rule version, the spans that the rule found there.  A run scans
only pairs that the ledger lacks and then joins the findings back to all
paths, so a history full of repeated files costs one scan per distinct text.
All work is DataFrame expressions on the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import scratch_folder


class Rule(NamedTuple):
    """A kind of secret.  ``value_group`` must have ``min_length`` characters or more."""

    kind: str
    pattern: str
    version: int = 1
    value_group: int = 0
    min_length: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Kinds in the order in which they are listed for equal starts.  A run of 16
# or more hexadecimal digits starts where any longer match would, so the
# minimum stands in the pattern; an assignment's value is measured afterwards,
# because a short value still uses up its text.
RULES = (
    Rule(
        "assign",
        r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
        r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=1, min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start:long,end:long>>"


def match_lengths(text: Column, rule: Rule) -> Column:
    """``array<struct<gap,hit,keep>>``: the text as gaps and matches in turn, by their lengths in code points.

    ``keep`` marks matches whose value is long enough.  Running totals of the
    lengths give the positions.  Null for a text without a match.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("hit"),
        F.transform(
            F.regexp_extract_all(text, pattern, F.lit(rule.value_group)), lambda v: F.char_length(v) >= rule.min_length
        ).alias("keep"),
    )
    return F.when(text.rlike(rule.pattern), pieces)


def place_spans(scanned: DataFrame) -> DataFrame:
    """``blob``, ``rule`` and the kept ``spans`` in code points, end exclusive, from a text's ``pieces``.

    Every match is a row of its own here, so the time grows with the number of
    matches, however many one text holds.
    """
    pieces = scanned.select("blob", "rule", F.posexplode_outer("pieces").alias("place", "piece"))
    before = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    length = F.col("piece.gap").cast("long") + F.coalesce("piece.hit", F.lit(0))
    span = F.struct((F.col("end") - F.col("piece.hit")).alias("start"), "end")
    return (
        pieces.withColumn("end", F.sum(length).over(before)).groupBy("blob", "rule")
        .agg(F.array_sort(F.collect_list(F.when(F.col("piece.keep"), span))).alias("spans"))
    )


def address_versions(versions: DataFrame, text: str = "text") -> DataFrame:
    """``versions`` with ``blob``, the SHA-256 of the text; a missing text is an empty one."""
    return versions.withColumn("blob", F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def update_ledger(
    versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, text: str = "text"
) -> DataFrame:
    """Scan what the ledger lacks, add it to the ledger, and return the whole ledger.

    Copies of a text meet after a partial aggregation in each task, so even a
    text that fills a third of the history reaches the scan a few times only.
    """
    spark = versions.sparkSession
    blobs = (
        address_versions(versions, text).groupBy("blob")
        .agg(F.first(F.coalesce(F.col(text), F.lit(""))).alias("content"))
    )
    # The aggregated set holds one short name per rule.
    seen = read_ledger(spark, ledger_path).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    todo = blobs.join(seen, "blob", "left")
    results = [
        F.when(
            F.col("seen").isNull() | ~F.array_contains("seen", rule.key),
            F.struct(F.lit(rule.key).alias("rule"), match_lengths(F.col("content"), rule).alias("pieces")),
        )
        for rule in rules
    ]
    scanned = (
        todo.select("blob", F.explode(F.array(*results)).alias("result"))
        .filter(F.col("result").isNotNull()).select("blob", "result.*")
    )
    place_spans(scanned).write.mode("append").parquet(ledger_path)
    return read_ledger(spark, ledger_path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table at ``path``; no rows where it doesn't exist yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def findings_by_path(addressed: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows that have a ``blob`` with ``secrets``: every span by start, then in the order of the rules.

    ``secrets`` is ``array<struct<start,rank,kind,end>>``, empty for a clean
    text.  Only texts with findings take part in the join.
    """
    known = F.create_map(*[F.lit(x) for rank, r in enumerate(rules) for x in (r.key, rank)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    rank = known[F.col("rule")]
    found = (
        ledger.filter(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0))
        .withColumn("rank", rank)
        .select("blob", F.transform(
            "spans", lambda s: F.struct(s.start.alias("start"), F.col("rank").alias("rank"),
                                        kinds[F.col("rank")].alias("kind"), s.end.alias("end"))
        ).alias("spans"))
        .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("secrets"))
    )
    empty = F.expr("cast(array() as array<struct<start:long,rank:int,kind:string,end:long>>)")
    return addressed.join(found, "blob", "left").withColumn("secrets", F.coalesce("secrets", empty))


def scan_documents(documents: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of them.

    Null texts are empty ones; repeated rows each get their result; an empty
    table gives no rows.  Other columns of the input are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    ledger = update_ledger(documents, ledger_path or scratch_folder(spark, "secret-ledger"))
    # The text is needed for its address only, so the join carries no text.
    found = findings_by_path(address_versions(documents).select("doc_id", "blob"), ledger)
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"),
    )


def redact_secrets(documents: DataFrame, mark: str = "[secret]", ledger_path: str | None = None) -> DataFrame:
    """``documents`` with every found secret replaced by ``mark`` and ``n_chars`` brought up to date.

    Spans of different kinds that overlap or touch are replaced as one.
    """
    spark = documents.sparkSession
    ledger = update_ledger(documents, ledger_path or scratch_folder(spark, "secret-ledger"))

    def step(state, span):
        between = F.substr(F.col("text"), (state.at + 1).cast("int"), F.greatest(span.start - state.at, F.lit(0)).cast("int"))
        apart = (span.start > state.at) | (state.at == 0)
        return F.struct(
            F.greatest(state.at, span.end).alias("at"),
            F.when(apart, F.concat(state.text, between, F.lit(mark))).otherwise(state.text).alias("text"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(
        "secrets", start, step, lambda s: F.concat(s.text, F.substr(F.col("text"), (s.at + 1).cast("int")))
    )
    # The input row travels as one struct, so none of its columns can clash.
    rows = address_versions(documents.select(F.struct(*documents.columns).alias("row"), "text"))
    updated = {
        "text": F.when(F.size("secrets") > 0, F.col("clean")).otherwise(F.col("row.text")),
        "n_chars": F.when(F.size("secrets") > 0, F.char_length("clean").cast("long")).otherwise(F.col("row.n_chars")),
    }
    return findings_by_path(rows, ledger).withColumn("clean", clean).select(
        *[updated.get(c, F.col("row")[c]).alias(c) for c in documents.columns]
    )
