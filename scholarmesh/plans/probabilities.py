"""How likely a candidate profile is the researcher's own, learnt without labelled examples.

Three yes-or-no facts are known of every pair: same name, same employer, a paper in common.
Expectation-maximisation splits the pairs into matches and others, whose facts are taken as
independent.  Pairs with the same facts are alike, so only the eight counts reach the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmesh.operators.joins import probably_wanted
from scholarmesh.plans.discovery import judged_candidates
from scholarmesh.plans.linking import works_for_roster_dois
from scholarmesh.session import materialize
from scholarmesh.sources.tables import Tables

FLAGS = ["same_name", "same_employer", "same_paper"]


def match_evidence(t: Tables) -> DataFrame:
    """Candidate pairs of the name search with the three flags, which are never null."""
    pairs = judged_candidates(t, reuse=True).select("researcher_id", "author_id", "same_name", "same_employer")
    asked = t.roster.select("researcher_id", F.trim("doi").alias("doi")).where("researcher_id is not null and doi != ''").distinct()
    works = works_for_roster_dois(t).select("work_id", F.trim("doi").alias("doi"))
    papers = materialize(asked.join(works, "doi").select("researcher_id", "work_id").distinct(), "researcher-papers")
    written = probably_wanted(t.authorships.select("work_id", "author_id"), papers, "work_id").join(papers, "work_id").select("researcher_id", "author_id")
    pairs = pairs.join(written.distinct().withColumn("same_paper", F.lit(True)), ["researcher_id", "author_id"], "left")
    return pairs.select("researcher_id", "author_id", *[F.coalesce(name, F.lit(False)).alias(name) for name in FLAGS])


def _probability(facts: tuple[bool, ...], share: float, matches: list[float], others: list[float]) -> float:
    yes, no = share, 1 - share
    for fact, m, u in zip(facts, matches, others):
        yes *= m if fact else 1 - m
        no *= u if fact else 1 - u
    return yes / (yes + no)


def fit_shares(counts: dict[tuple[bool, ...], int], rounds: int = 100) -> tuple[float, list[float], list[float]]:
    """Share of matches, and each flag's share among matches and among others, from the number of pairs with each facts.

    At the start a tenth of the pairs are matches, and each flag holds for 0.9 of them and 0.1 of the others."""
    share, matches, others = 0.1, [0.9] * len(FLAGS), [0.1] * len(FLAGS)
    total = sum(counts.values())
    for _ in range(rounds if total else 0):
        weights = {facts: n * _probability(facts, share, matches, others) for facts, n in counts.items()}
        matched = sum(weights.values())
        share = matched / total
        if matched > 0:
            matches = [sum(w for facts, w in weights.items() if facts[i]) / matched for i in range(len(FLAGS))]
        if matched < total:
            others = [sum(counts[facts] - w for facts, w in weights.items() if facts[i]) / (total - matched) for i in range(len(FLAGS))]
    return share, matches, others


def match_probabilities(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Every candidate pair with its flags and probability, and the final shares (``flag``, ``among_matches``, ``among_others``)."""
    evidence = materialize(match_evidence(t), "match-evidence")
    counts = {tuple(row[name] for name in FLAGS): row["count"] for row in evidence.groupBy(*FLAGS).count().collect()}
    share, matches, others = fit_shares(counts)
    probability = F.lit(None).cast("double")
    for facts in counts:
        same = F.lit(True)
        for name, fact in zip(FLAGS, facts):
            same = same & (F.col(name) == fact)
        probability = F.when(same, round(_probability(facts, share, matches, others), 4)).otherwise(probability)
    shares = t.spark.createDataFrame(list(zip(FLAGS, matches, others)), "flag string, among_matches double, among_others double")
    return evidence.withColumn("probability", probability), shares
