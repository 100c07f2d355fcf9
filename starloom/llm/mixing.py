"""Mix sources according to target weights, using only DataFrame operations.

Each source gets a word budget, which is first filled with full epochs that each include every document
of the source once. The remainder is filled by weighted sampling without replacement (Efraimidis and
Spirakis, 2006): each document gets an exponential random key divided by its quality weight, and
documents are selected in ascending key order while their cumulative word count fits the budget.

Running totals are computed over range partitions of a global sort, so a large source is never
forced into a single task, and the sources never need to be collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import assign_row_keys, checkpoint_and_free_shuffle
from starloom.llm.text import WORD_PATTERN
from starloom.operators.lookups import (
    broadcast_if_small,
    prepare_join_side,
    join_lookup,
)
from starloom.operators.ordering import number_rows, running_totals

# Fraction of a text's bytes that are not markup or exclamation marks: a cheap proxy for a quality score.
PLAIN_TEXT_RATIO = "try_divide(octet_length(regexp_replace(text, '[#*$%&|<>!]+', '')), octet_length(text))"

_MIN_QUALITY = 1e-9
_SOURCE_KEY = ["no_source", "source_name"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` are positive integers assigned cyclically to the sources in code point order, nulls
    last. The total budget is ``budget`` times the corpus word count. Each source is capped at
    ``max_epochs`` epochs, and any excess budget is redistributed by weight. ``quality`` is a SQL expression
    over a document's columns; null, NaN and non-positive values get the lowest sampling priority.
    """

    weights: Sequence[int] = (1,)
    budget: float = 1.0
    max_epochs: int = 3
    quality: str = PLAIN_TEXT_RATIO
    seed: int = 0

    def __post_init__(self):
        if min(self.weights, default=0) <= 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "weights and max_epochs must be positive, and the budget not negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document with the number of times it appears in the mix.

    The columns are ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the
    words ``taken``, ``copies`` and ``source``. Documents are never split, so a source deviates from its
    target by at most half of the first document that does not fit. Null is treated as its own source,
    null and empty texts have size 0, and duplicate rows count as separate documents. Ties are broken by
    id, nulls last, so the result is deterministic. Other columns are used only by ``config.quality``,
    and empty input returns no rows.
    """
    return _build_plan(
        assign_row_keys(documents, "doc_id", "source", "text"), config
    ).drop("row")


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with each row of ``documents`` repeated as many times as ``plan_mix`` specifies."""
    records = assign_row_keys(documents, "doc_id", "source", "text")
    selected = records.join(
        prepare_join_side(
            _build_plan(records, config).filter("copies > 0").select("row", "copies")
        ),
        "row",
    )
    return selected.selectExpr("record", "explode(sequence(1, copies))").select(
        "record.*"
    )


def _build_plan(records: DataFrame, config: MixConfig) -> DataFrame:
    doc_stats = checkpoint_and_free_shuffle(_compute_document_stats(records, config))
    sources = broadcast_if_small(
        checkpoint_and_free_shuffle(_compute_source_targets(doc_stats, config))
    )
    uniform = f"(shiftrightunsigned(xxhash64({config.seed}, row), 12) + 0.5D) / {2**52}"
    with_sampling_keys = join_lookup(
        doc_stats, sources, _SOURCE_KEY, "inner"
    ).selectExpr("*", f"-ln({uniform}) / quality AS draw")
    ranked = running_totals(
        with_sampling_keys, ["place", "draw", "row"], words_so_far="size"
    ).selectExpr("*", "rest - (words_so_far - words_before) AS room")
    with_top_ups = ranked.join(_select_top_up_documents(ranked), "row", "left")
    copies = "epochs + int(rest > 0 AND room >= 0 OR closes IS NOT NULL)"
    return with_top_ups.selectExpr(
        "row",
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * ({copies}) AS taken",
        f"{copies} AS copies",
        "if(no_source, NULL, source_name) AS source",
    )


def _compute_document_stats(records: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each document's source key, word count and quality score in a single pass over the texts."""
    row_alias = (
        "_" * max(len(name) for name in records.schema["record"].dataType.names) + "row"
    )
    return records.selectExpr(f"row AS {row_alias}", "record.*").selectExpr(
        f"{row_alias} AS row",
        "doc_id",
        "source IS NULL AS no_source",
        "coalesce(source, '') AS source_name",
        f"bigint(coalesce(regexp_count(text, r'{WORD_PATTERN}'), 0)) AS size",
        f"greatest(nanvl(double({config.quality}), 0), {_MIN_QUALITY}) AS quality",
    )


def _compute_source_targets(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's index (``place``) and ``target``, split into full ``epochs`` and a remainder (``rest``).

    Uses water-filling: every source below its cap gets ``level`` words per unit of weight. With
    sources sorted by the level at which they reach their cap, each prefix gives a lower bound on
    ``level``, and the largest bound is exact.
    """
    sources = number_rows(
        doc_stats.groupBy(*_SOURCE_KEY).agg(F.expr("sum(size) AS source_size")),
        _SOURCE_KEY,
        "place",
        -1,
    )
    weight = f"array({', '.join(map(str, config.weights))})[int(place % {len(config.weights)})]"
    sources = sources.selectExpr(
        "*", f"{weight} AS weight", f"{config.max_epochs} * source_size AS most"
    )
    total_words, total_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).first()

    cumulative = running_totals(
        sources,
        [F.expr("most / weight"), "place"],
        most_so_far="most",
        weight_so_far="weight",
    )
    remaining_words = f"{config.budget * total_words!r}D - (most_so_far - most)"
    (level,) = cumulative.selectExpr(
        f"coalesce(max(({remaining_words}) / ({total_weight} - weight_so_far + weight)), 0)"
    ).first()
    return running_totals(sources, ["place"], words_so_far="source_size").selectExpr(
        *_SOURCE_KEY,
        "place",
        "source_size",
        "words_so_far - source_size AS words_before",
        f"least(double(most), {level!r}D * weight) AS target",
        "int(coalesce(floor(try_divide(target, source_size)), 0)) AS epochs",
        "target - epochs * source_size AS rest",
    )


def _select_top_up_documents(ranked: DataFrame) -> DataFrame:
    """Select the unsampled document that brings each source closest to its target, if any reduces the gap."""
    unsampled = ranked.filter("room < 0")
    gaps = broadcast_if_small(
        checkpoint_and_free_shuffle(
            unsampled.filter("room + size > 0").selectExpr(
                "place", "room + size AS gap"
            )
        )
    )
    candidates = join_lookup(unsampled, gaps, ["place"], "inner").filter(
        "abs(gap - size) < gap"
    )
    best = candidates.groupBy("place").agg(
        F.expr("min_by(row, (abs(gap - size), draw, row)) AS row")
    )
    return best.selectExpr("row", "true AS closes")
