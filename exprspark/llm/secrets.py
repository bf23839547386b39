"""Secret scans over every stored version of a text, each distinct content scanned once per rule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprspark.llm.common import save, table


@dataclass(frozen=True)
class Rule:
    """A pattern whose group ``group`` must have at least ``least`` characters to count.

    A changed pattern needs a new ``version``; contents scanned under an older one are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


# In the order in which findings of equal start are reported.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MASK = "[secret]"


def blob_id(text: Column) -> Column:
    """The address of a content: the SHA-256 of its text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the contents that the ledger has not seen under the current rules.

    ``versions`` holds one row per stored version: ``version_id``, ``blob`` (see ``blob_id``) and
    ``text``.  ``ledger`` holds a row per content, kind and rule version scanned so far, with the
    ``spans`` found (code points from 0, end exclusive).  Returns the rows to append to it.
    Equal contents are scanned once, whatever the number of versions that hold them.
    """
    due = versions.groupBy("blob").agg(F.min("version_id").alias("version_id"))
    due = due.select("*", F.explode(F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                                              for r in rules))).alias("rule")).select("blob", "version_id", "rule.*")
    if ledger is not None:
        due = due.join(ledger.select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti")
    due = due.groupBy("blob", "version_id").agg(F.collect_set("kind").alias("kinds"))
    texts = (versions.select("version_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(due, "version_id").where(blob_id(F.col("text")) == F.col("blob")))
    # A version stored in several equal rows is joined as often; one set of matches stays for each content.
    found = (texts.select("blob", F.array(*map(_matches, rules)).alias("all")).dropDuplicates(["blob"])
             .select("blob", F.explode("all").alias("r")).where("r.due").select("blob", "r.*"))

    # What lies between the matches has known lengths, which place the matches in the text.
    found = found.select("blob", "kind", "version", "least", F.posexplode_outer("found").alias("pos", "m"))
    before = Window.partitionBy("blob", "kind", "version").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.coalesce("m.n", F.lit(0))).over(before).cast("int")
    counts = F.col("m.own") >= F.col("least")
    return (found.withColumn("end", end)
            .withColumn("span", F.when(counts, F.struct((F.col("end") - F.col("m.n")).alias("start"), "end")))
            .groupBy("blob", "kind", "version").agg(F.sort_array(F.collect_set("span")).alias("spans")))


def _matches(rule: Rule) -> Column:
    pattern = F.lit(rule.pattern)
    sizes = [F.transform(part, F.length).alias(name) for name, part in (
        ("gap", F.split("text", rule.pattern, -1)), ("n", F.regexp_extract_all("text", pattern, F.lit(0))),
        ("own", F.regexp_extract_all("text", pattern, F.lit(rule.group))))]
    due = F.array_contains("kinds", rule.kind)
    return F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), due.alias("due"),
                    F.lit(rule.least).alias("least"),
                    F.when(due & F.col("text").rlike(rule.pattern), F.arrays_zip(*sizes)).alias("found"))


def findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per content with secrets: ``spans``, an array of ``start, place, end, kind`` by start, then rule order."""
    now = None
    for place, rule in enumerate(rules):
        own = (F.col("kind") == rule.kind) & (F.col("version") == rule.version)
        now = F.when(own, place) if now is None else now.when(own, place)
    return (ledger.withColumn("place", now).where("place is not null and size(spans) > 0")
            .select("blob", F.explode(F.transform("spans", lambda s: F.struct(
                s.start.alias("start"), F.col("place").alias("place"), s.end.alias("end"), F.col("kind").alias("kind"))
            )).alias("span")).groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans")))


def secret_spans(spark: SparkSession, folder: str, ledger: DataFrame | None = None) -> DataFrame:
    """Secrets of every document of ``documents``: counts by kind and their places in the text.

    Contents in ``ledger``, if given, are not scanned again.
    """
    docs = table(spark, folder, "documents")
    versions = docs.select(F.col("doc_id").alias("version_id"), "text", blob_id(F.col("text")).alias("blob"))
    new = save(scan_new(versions, ledger), "ledger")
    known = new if ledger is None else new.unionByName(ledger)
    found = versions.select(F.col("version_id").alias("doc_id"), "blob").join(findings(known), "blob", "left")
    spans = F.coalesce(F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","), F.lit(""))

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("spans", lambda s: s.kind == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by ``MASK``; ``n_chars`` follows the new text.

    No document is dropped.  Texts without secrets stay as they are, null ones too.
    """
    versions = docs.select(F.col("doc_id").alias("version_id"), "text", blob_id(F.col("text")).alias("blob"))
    found = findings(save(scan_new(versions), "ledger")).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    # Walks over the spans by start; one that overlaps what is masked already only extends it.
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        fresh = span.start >= done.at
        gap = F.substr("text", done.at + 1, span.start - done.at)
        return F.struct(F.greatest(done.at, span.end).alias("at"),
                        F.when(fresh, F.concat(done.out, gap, F.lit(MASK))).otherwise(done.out).alias("out"))

    masked = F.aggregate("_spans", start, step, lambda done: F.concat(done.out, F.substr("text", done.at + 1)))
    out = docs.withColumn("_blob", blob_id(F.col("text"))).join(found, "_blob", "left")
    out = out.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
