"""Mixing documents to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprspark.llm.common import save, table

LEVELS = ["domain", "lang", "source"]
# Target weights by level.  Names not listed weigh as much as UNLISTED; a level without
# targets weighs its nodes by their tokens to the power TEMPER, which lifts small ones.
TARGETS = {"lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}
UNLISTED = 0.05
TEMPER = 0.7
# Sources whose trailing numbers leave the same remainder form a domain.
DOMAINS = 4
# How often a document may be used to fill the share of a small source.
MAX_EPOCHS = 4
SEED = 17


def word_count(text: Column) -> Column:
    """Words of a text, the token measure of the budgets; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def domain_of(source: Column) -> Column:
    """The domain of a source by its trailing number; ``other`` without one."""
    number = F.regexp_extract(source, r"(\d{1,9})$", 1)
    return F.when(number != "", F.concat(F.lit("domain"), (number.cast("int") % DOMAINS).cast("string"))) \
        .otherwise("other")


def leaf_columns() -> dict[str, Column]:
    """The place of a document in the tree; null languages and sources count as empty names."""
    return {"domain": domain_of(F.coalesce("source", F.lit(""))),
            "lang": F.coalesce("lang", F.lit("")), "source": F.coalesce("source", F.lit(""))}


def leaf_budgets(leaves: DataFrame, total: float, targets: dict[str, dict[str, float]] = TARGETS,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Token budget of each leaf, from weights handed down the tree.

    ``leaves`` holds the columns of ``LEVELS`` and ``tokens``.  From the root down, each node
    shares its budget among its children by weight.  A child whose subtree can't give its
    share even in ``max_epochs`` gives all it can, and its siblings take the rest; only what
    a whole subtree lacks reaches the siblings of its parent.  Adds ``budget``.
    """
    share = None
    for depth, level in enumerate(LEVELS, 1):
        parents = LEVELS[:depth - 1]
        nodes = _nodes(leaves, depth, targets, max_epochs)
        nodes = nodes.withColumn("given", F.lit(float(total))) if share is None else nodes.join(share, parents)
        share = _fill(nodes, parents, level).select(*LEVELS[:depth], F.col("budget").alias("given"))
    return leaves.join(share, LEVELS, "left").withColumn("budget", F.coalesce("given", F.lit(0.0))).drop("given")


def _nodes(leaves: DataFrame, depth: int, targets: dict[str, dict[str, float]], max_epochs: int) -> DataFrame:
    # The nodes of a level that hold tokens, with their weight and the most that they can give.
    level = LEVELS[depth - 1]
    nodes = leaves.groupBy(*LEVELS[:depth]).agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")
    if level in targets:
        given = F.create_map(*(F.lit(x) for pair in targets[level].items() for x in pair))
        weight = F.coalesce(F.try_element_at(given, F.col(level)), F.lit(UNLISTED))
    else:
        weight = F.pow("tokens", F.lit(TEMPER))
    return nodes.select("*", weight.cast("double").alias("weight"), (F.col("tokens") * max_epochs).alias("most"))


def least_total(leaves: DataFrame, min_epochs: int, targets: dict[str, dict[str, float]] = TARGETS,
                max_epochs: int = MAX_EPOCHS) -> float:
    """The smallest total whose budgets use every leaf for ``min_epochs``.

    The leaf furthest above its target share gets exactly that, and the others grow with it as far
    as ``max_epochs`` allows.  From the leaves up, the child that needs most for its weight
    sets the level to which its siblings are filled.
    """
    needs = leaves.where("tokens > 0").select(*LEVELS, (F.col("tokens") * float(min_epochs)).alias("need"))
    for depth in range(len(LEVELS), 0, -1):
        parents = LEVELS[:depth - 1]
        nodes = _nodes(leaves, depth, targets, max_epochs).join(needs, LEVELS[:depth])
        family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
        nodes = nodes.withColumn("height", F.max(F.col("need") / F.col("weight")).over(family))
        needs = nodes.groupBy(*parents).agg(F.sum(F.least("most", F.col("height") * F.col("weight"))).alias("need"))
    return float(needs.first()[0] or 0)


def _fill(nodes: DataFrame, parents: list[str], level: str) -> DataFrame:
    # Children in the order in which they run dry: each is full if an equal level over it and
    # all later ones would exceed what it has.  The first that is not full sets the level.
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = family.orderBy(F.col("most") / F.col("weight"), level)
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("height", (F.col("given") - before) / after)
    full = F.col("most") <= F.col("height") * F.col("weight")
    height = F.max(F.when(~full, F.col("height"))).over(family)
    return nodes.withColumn("budget", F.when(full, F.col("most")).otherwise(F.greatest(F.lit(0.0), height * F.col("weight"))))


def turn(epoch: Column, doc_id: Column) -> Column:
    """The seeded place of a document in the order of an epoch, a non-negative long."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), epoch, doc_id), 1)


def mixing_plan(counted: DataFrame, total: float | None = None, targets: dict[str, dict[str, float]] = TARGETS,
                max_epochs: int = MAX_EPOCHS, min_epochs: int = 0) -> DataFrame:
    """What each leaf contributes: whole epochs, and the last turn taken of the one after.

    ``counted`` holds ``doc_id``, ``tokens`` and the columns of ``LEVELS``.  ``total`` is the
    number of tokens wanted, by default as many as there are, or as many as it takes to use every
    leaf for ``min_epochs`` at its target weight.  A given total may be too small for
    ``min_epochs``, which then exceed the budgets.

    The prefix of the last epoch is found in two steps, so that no leaf is sorted as a whole:
    sums over 4,096 ranges of turns give the range in which the budget ends, and only the
    documents of that range are put in order.
    """
    leaves = save(counted.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "leaves")
    if total is None and min_epochs:
        total = least_total(leaves, min_epochs, targets, max_epochs)
    elif total is None:
        total = float(leaves.agg(F.sum("tokens")).first()[0] or 0)
    budget = F.greatest("budget", F.col("tokens") * F.lit(float(min_epochs)))
    # A hair is added so that rounding never leaves the last document of an epoch out.
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("tokens")) + 1e-9), F.lit(1)).cast("int")
    plan = save(leaf_budgets(leaves, total, targets, max_epochs).withColumn("budget", budget)
                .withColumn("epochs", epochs)
                .withColumn("rest", F.col("budget") - F.col("tokens") * F.col("epochs")), "budgets")

    partial = plan.where("rest >= 1").select(*LEVELS, "epochs", "rest")
    turns = (counted.select("doc_id", "tokens", *LEVELS).join(partial, LEVELS)
             .withColumn("turn", turn(F.col("epochs"), F.col("doc_id")))
             .withColumn("range", F.shiftright("turn", 51)))
    earlier = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (turns.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("n"))
            .withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .where((F.col("start") < F.col("rest")) & (F.col("start") + F.col("n") >= F.col("rest"))))
    ahead = Window.partitionBy(*LEVELS).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    last = (turns.join(sums.select(*LEVELS, "range", "start"), [*LEVELS, "range"])
            .withColumn("start", F.col("start") + F.coalesce(F.sum("tokens").over(ahead), F.lit(0)))
            .where(F.col("start") < F.col("rest")).groupBy(*LEVELS).agg(F.max("turn").alias("last_turn")))
    return plan.join(last, LEVELS, "left").withColumn("last_turn", F.coalesce("last_turn", F.lit(-1))).drop("rest")


def shares_reached(plan: DataFrame, targets: dict[str, dict[str, float]] = TARGETS) -> DataFrame:
    """Per leaf of a plan: ``tokens``, ``budget``, and its ``target`` and ``reached`` share of all tokens used."""
    used = plan.where("tokens > 0").select(*LEVELS, "tokens", "budget")
    leaves = used.drop("budget")
    # A total of one token exhausts no leaf, so its budgets are the targets.
    return (leaf_budgets(leaves, 1.0, targets).withColumnRenamed("budget", "target")
            .join(used.select(*LEVELS, "budget"), LEVELS).crossJoin(used.agg(F.sum("budget").alias("all")))
            .select(*LEVELS, "tokens", "budget", "target", (F.col("budget") / F.col("all")).alias("reached")))


def times_used() -> Column:
    """How often the plan's leaf uses a document."""
    return F.col("epochs") + (turn(F.col("epochs"), F.col("doc_id")) <= F.col("last_turn")).cast("int")


def count_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, tokens and place in the tree of every document, saved for the steps of the plan."""
    return save(docs.select("doc_id", word_count(F.col("text")).alias("tokens"),
                            *(c.alias(n) for n, c in leaf_columns().items())), "token-counts")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document of ``documents`` enters a mixture with the target weights.

    Returns ``doc_id, domain, lang, source, tokens, times`` for the documents used.
    """
    counted = count_documents(table(spark, folder, "documents"))
    plan = mixing_plan(counted).drop("tokens", "budget")
    return (counted.join(plan, LEVELS).withColumn("times", times_used()).where("times > 0")
            .select("doc_id", *LEVELS, "tokens", "times"))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with the documents of under-weighted sources repeated, none left out.

    The source furthest above its target weight is used once, and the others as often as their
    weights ask for, up to ``MAX_EPOCHS``; ``shares_reached`` tells how close they come.
    Every column is kept; a document used several times appears in as many rows.
    """
    plan = mixing_plan(count_documents(docs), min_epochs=1)
    names = {n: f"_leaf_{n}" for n in LEVELS}
    plan = plan.select(*(F.col(n).alias(new) for n, new in names.items()), F.col("epochs").alias("_epochs"),
                       F.col("last_turn").alias("_last_turn"))
    times = F.col("_epochs") + (turn(F.col("_epochs"), F.col("doc_id")) <= F.col("_last_turn")).cast("int")
    return (docs.select("*", *(c.alias(names[n]) for n, c in leaf_columns().items())).join(plan, [*names.values()])
            .withColumn("_time", F.explode(F.sequence(F.lit(1), times))).select(*docs.columns))
