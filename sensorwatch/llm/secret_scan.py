"""Secrets in documents, scanned once per distinct text and rule.

Texts are addressed by their SHA-256.  A ledger folder remembers which texts were scanned
with which rules, and what was found.  A run scans only texts with a rule that is new to them, and
joins the findings back to every document that holds the text.  The ledger is
written findings first: if a run is lost half-way, the next one scans again
and readers drop the repeated findings.

Positions count code points from 0, ends exclusive.  Null texts count as empty.
Repeated rows are returned as often as they occur.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.staging import table
from sensorwatch.session import run_folder


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return "\n".join(map(str, self))


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# What can stand between the lines of a key: white space, also escaped, and marks of quotes and comments.
_BREAK = r"""(?:\\[nrt]|\+(?=\s)|<br */?>|[\s"'>#*|,\\])"""
# A key runs to its END line.  If that is missing, it runs over its headers and base64 lines, of which the last may be short.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info):\s*+[^\s\\]++)*+"
    rf"(?:(?:{_BREAK}*+[A-Za-z0-9+/]{{16,}}+)++(?:{_BREAK}++[A-Za-z0-9+/]++)?+={{0,2}})?+)")
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY, 0, 0),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 0),
    Rule("host_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,})", 0, 0),
)


def digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _matches(rule: Rule) -> Column:
    """Per match of a rule in ``text``: characters since the last match, length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    gaps = F.split("text", rule.pattern, -1)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    group = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else whole
    rows = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), group.alias("part"))
    return F.transform(rows, lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("length"),
        (F.length(m["part"]) >= rule.least).alias("counts")))


def find(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings (digest, kind, start, end) in ``texts`` (digest, text, known rule versions)."""
    due = [(r, ~F.array_contains("known", r.version) & F.col("text").rlike(r.pattern)) for r in rules]
    hits = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.when(is_due, _matches(r)).alias("matches"))
                     for r, is_due in due))
    so_far = (Window.partitionBy("digest", "kind").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (texts.select("digest", F.explode(hits).alias("hit"))
            .select("digest", "hit.kind", F.posexplode("hit.matches").alias("place", "m"))
            .withColumn("end", F.sum(F.col("m.gap") + F.col("m.length")).over(so_far))
            .where("m.counts")
            .select("digest", "kind", (F.col("end") - F.col("m.length")).alias("start"), "end"))


def scan(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring ``ledger`` up to date with ``documents`` and return their findings.

    Returns digest and spans, an array of (start, rule, kind, end) in that order,
    for every distinct text of ``documents`` with findings; ``rule`` is a rule's place in ``rules``.
    """
    spark = documents.sparkSession
    scanned, findings = f"{ledger.rstrip('/')}/scanned", f"{ledger.rstrip('/')}/findings"
    kinds = "digest string, kind string, version string, start long, end long"
    spark.createDataFrame([], "digest string, versions array<string>").write.mode("ignore").parquet(scanned)
    spark.createDataFrame([], kinds).write.mode("ignore").parquet(findings)
    versions = F.array(*(F.lit(r.version) for r in rules))
    known = (spark.read.schema("digest string, versions array<string>").parquet(scanned)
             .groupBy("digest").agg(F.array_distinct(F.flatten(F.collect_list("versions"))).alias("known")))
    blobs = (documents.select(digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
             .dropDuplicates(["digest"])
             .join(known, "digest", "left")
             .withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
             .where(F.size(F.array_except(versions, "known")) > 0))
    version = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.version)))
    (find(blobs, rules).select("digest", "kind", version[F.col("kind")].alias("version"), "start", "end")
     .write.mode("append").parquet(findings))
    (documents.select(digest(F.col("text")).alias("digest")).distinct()
     .select("digest", versions.alias("versions")).join(known, "digest", "left")
     .where("known is null or size(array_except(versions, known)) > 0").select("digest", "versions")
     .write.mode("append").parquet(scanned))
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)))
    return (spark.read.schema(kinds).parquet(findings)
            .withColumn("rule", order[F.col("version")]).where("rule is not null").distinct()
            .groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("start", "rule", "kind", "end"))).alias("spans")))


def redact(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
           mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``.

    A column n_chars, if there is one, follows the new text.  Null texts stay null.
    """
    found = (scan(documents, ledger, rules)
             .select(F.col("digest").alias("__digest"), F.col("spans").alias("__spans")))

    def cut(done: Column, span: Column) -> Column:
        before = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["text"])
                        .otherwise(F.concat(done["text"], before, F.lit(mark))).alias("text"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    rest = F.aggregate("__spans", start, cut, lambda done: F.concat(
        done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    clean = (documents.withColumn("__digest", digest(F.col("text"))).join(found, "__digest", "left")
             .withColumn("text", F.when(F.col("__spans").isNotNull(), rest).otherwise(F.col("text"))))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.col("__spans").isNotNull(), F.length("text").cast(kind))
                                 .otherwise(F.col("n_chars")))
    return clean.select(documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, scanned into a new ledger.

    Spans are spelled kind:start:end and joined by commas.
    """
    documents = table(spark, folder, "documents")
    found = scan(documents, run_folder(spark, "secret-ledger"))

    def spell(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(rule: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == rule))

    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    texts = found.select("digest", *(count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)), F.sha2(spell(base).cast("binary"), 256).alias("base_sha256"), spell(F.col("spans")).alias("spans"))
    counts = [f"n_{r.kind}" for r in BASE_RULES]
    return (documents.select("doc_id", digest(F.col("text")).alias("digest")).join(texts, "digest", "left")
            .select("doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                    F.coalesce("base_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))
