"""Mixing documents so that domains reach target shares of the tokens.

A classifier learned from labelled rows gives every document a soft membership
in each domain.  Projected gradient descent then finds a nonnegative rate per
document, as close to one as possible, with which the expected tokens of every
domain match the targets.  Everything runs as DataFrame operations; only one
number per domain reaches the driver in each step.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.models import saved
from clicklens.session import checkpointed, scratch_folder, small_tasks

log = logging.getLogger(__name__)

# In each step of the fit, every task passes on a number per feature and domain,
# so a task reads enough texts for these numbers to be few beside them.
FIT_SPLIT_BYTES = 64 << 20


def _words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def fit_domains(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Learn domains from all ``labelled`` rows with ``text`` and ``domain``.

    Rows without a domain are left out.  Words are hashed and weighed by their
    share of the text, which keeps long texts' memberships soft.
    """
    words = checkpointed(labelled.where(F.col("domain").isNotNull())
                         .select("domain", _words(F.col("text")).alias("words")), "labelled_words")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="index", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features),
        Normalizer(inputCol="counts", outputCol="shares", p=1.0),
        LogisticRegression(featuresCol="shares", labelCol="index", family="multinomial", maxIter=20, regParam=0.001),
    ])
    with small_tasks(labelled.sparkSession, FIT_SPLIT_BYTES):
        model = pipeline.fit(words)
    return saved(model, scratch_folder(labelled.sparkSession, "domain_model"))


def with_memberships(docs: DataFrame, model: PipelineModel) -> tuple[DataFrame, list[str]]:
    """Save ``row`` (all columns of docs), ``tokens`` and ``member`` (one posterior per domain).

    ``tokens`` counts words between ASCII white space.  Returns the names of
    the domains in the order of ``member`` as well.
    """
    index, counts, shares, classifier = model.stages
    scored = (docs.select(F.struct(*docs.columns).alias("row"), _words(F.col("text")).alias("words"))
              .withColumn("tokens", F.size("words").cast("double")))
    for stage in (counts, shares, classifier):
        scored = stage.transform(scored)
    return checkpointed(scored.select("row", "tokens", vector_to_array("probability").alias("member")), "memberships"), index.labels


def _rate(moves: list[float]) -> Column:
    """Rate of a document: one, moved along its memberships and projected to at least zero."""
    return F.greatest(F.lit(0.0), sum((F.col("member")[i] * move for i, move in enumerate(moves)), F.lit(1.0)))


def _shares(targets: list[float | None], tokens: list[float]) -> list[float]:
    """Wanted shares that sum to one; a domain without a target keeps its present share."""
    present = [have / (sum(tokens) or 1.0) for have in tokens]
    left = 1.0 - sum(share for share, target in zip(present, targets) if target is None)
    wanted = sum(target for target in targets if target is not None)
    return [share if target is None else left * target / wanted if wanted else 0.0
            for share, target in zip(present, targets)]


def fit_rates(members: DataFrame, targets: list[float | None], tolerance: float = 1e-6, patience: int = 10,
              max_raise: float | None = None) -> Column:
    """Least-squares rates with which ``tokens`` times ``member`` sum to the targets.

    ``targets`` are token shares per domain, or None to keep a domain's
    present share; they are scaled to sum to one.  If all are zero, every rate
    stays one.  Each step moves the rates along the gradient, which is one
    number per domain, projects them to at least zero, and needs one sum over
    the documents.  Its length follows from how the last step changed the
    gradient.  Soft memberships can put targets out of reach: the steps end
    when ``patience`` of them bring the totals no closer, and a warning says by
    how much the shares are missed.

    The steps aim at the smallest total at which no domain has to shrink.
    Single documents can still fall below one, as the others' repeats add to
    their domain.  Shares do not depend on the total, so all rates are then
    raised together until the smallest is one.  Only documents that most
    likely belong to a domain with target zero may go.  ``max_raise`` limits
    how far the rates are raised; the lowest are then set to one, and the
    shares miss the targets by those documents.  A rate of zero cannot be
    raised: where the targets ask for one, the limit is ten.
    """
    count = len(targets)

    def totals(rate: Column) -> list[float]:
        found = members.agg(*[F.sum(F.col("tokens") * F.col("member")[i] * rate) for i in range(count)]).first()
        return [value or 0.0 for value in found]

    start = have = totals(F.lit(1.0))
    targets = _shares(targets, start)
    total = max((have / share for have, share in zip(start, targets) if share > 0), default=0.0)
    if not total:
        return F.lit(1.0)
    moves, best, closest, stalled, length = [0.0] * count, [0.0] * count, float("inf"), 0, 1.0
    missing = [total * share - now for share, now in zip(targets, have)]
    while True:
        gap = sum(value * value for value in missing) ** 0.5
        stalled = 0 if gap < 0.99 * closest else stalled + 1
        if gap < closest:
            best, closest = moves, gap
        if closest <= tolerance * total or stalled >= patience:
            break
        step = [length * value / first if first else 0.0 for value, first in zip(missing, start)]
        moves = [move + change for move, change in zip(moves, step)]
        before, missing = missing, [total * share - now for share, now in zip(targets, totals(_rate(moves)))]
        bend = sum(change * (old - new) for change, old, new in zip(step, before, missing))
        length = max(1.0, sum(change * change * first for change, first in zip(step, start)) / bend) if bend > 0 else 1.0
    if closest > 1e-3 * total:
        log.warning("the documents' memberships allow no mix with the wanted shares; they are missed by %.1f %% of the tokens",
                    100 * closest / total)
    wanted = F.array(*[F.col("member")[i] for i, share in enumerate(targets) if share > 0])
    stays = F.array_max(wanted) >= F.array_max("member")
    lowest = members.where(stays).agg(F.min(_rate(best))).first()[0]
    limit = max_raise or (float("inf") if lowest else 10.0)
    scale = 1.0 if lowest is None else min(1.0 / lowest if lowest else limit, limit)
    return F.greatest(F.when(stays, 1.0).otherwise(0.0), _rate(best) * scale)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rate and number of copies of every document.

    Returns ``row`` (the columns of ``docs``), ``tokens``, ``memberships`` (a
    map from domain to posterior), ``rate`` and ``copies``: the rate rounded
    up or down at random by a hash of the id, so that copies average to the
    rate.  ``targets`` maps domains to shares of the tokens; a domain without a
    target keeps its present share, and the others divide the rest.
    A null text has no tokens.  Repeated rows are treated alike.  An empty
    table gives an empty result; without labelled rows every rate is one.
    """
    if labelled.where(F.col("domain").isNotNull()).isEmpty():
        return docs.select(F.struct(*docs.columns).alias("row"), F.lit(None).cast("double").alias("tokens"),
                           F.lit(None).cast("map<string,double>").alias("memberships"),
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members, domains = with_memberships(docs, fit_domains(labelled))
    rate = fit_rates(members, [targets.get(domain) for domain in domains])
    draw = F.pmod(F.xxhash64("row.doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return (members.withColumn("rate", rate)
            .select("row", "tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "member").alias("memberships"),
                    "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies")))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The documents as often as ``copies`` says, with their own columns."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
