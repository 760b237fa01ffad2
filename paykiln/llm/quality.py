"""Quality filter rules, run as a cascade that short-circuits at the first rule to reject a text.

Each rule's cost and rejections are profiled on a sample. The rule with the most rejections per
second runs first, and later rules see only the remaining texts. Rule order affects runtime and
which rule is reported for a text that fails several, but never which texts are kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from paykiln.llm.arrays import rebatch_by_bytes
from paykiln.llm.columns import map_column, sanitized_text, with_struct_fields
from paykiln.llm.text_measures import Measures

# Approximate number of rows sampled to profile the rules.
SAMPLE_ROWS = 2_000

# The sample is grouped by each text's failed rules, encoded as a bitmask in one signed int64.
MAX_RULES = 63

# Small enough for a batch's hash tables to fit in the CPU cache.
_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns a mask of the rejected texts in a batch."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost in seconds per text and its rejection rate on texts that reach it."""

    rule: QualityRule
    cost: float
    selectivity: float


# These two use only arithmetic, so they also apply to a DataFrame that has the counts as columns.
TOO_SHORT = QualityRule("too_short", lambda m: m.n_words < 20)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words
)

# Intended for writing systems that separate words with spaces.
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule("many_symbols", lambda m: 10 * m.n_symbols > m.n_words),
    QualityRule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    QualityRule("short_words", lambda m: m.word_chars < 2 * m.n_words),
    QualityRule("long_words", lambda m: m.word_chars > 12 * m.n_words),
    QualityRule("few_letters", lambda m: 2 * m.n_letters < m.word_chars),
    QualityRule("mostly_capitals", lambda m: 2 * m.n_capitals > m.n_letters),
    # Prose of any length has several times sqrt(n_words) distinct words.
    QualityRule("few_different_words", lambda m: m.n_distinct_words**2 < 4 * m.n_words),
)


def _compute_metrics(
    texts: pa.Array, report: Sequence[str]
) -> tuple[Measures, list[np.ndarray]]:
    metrics = Measures(texts)
    return metrics, [getattr(metrics, name) for name in report]


def _profile_rules(
    rules: Sequence[QualityRule],
    report: Sequence[str],
    stream: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's bitmask of failed rules and its share of each rule's CPU seconds."""
    for batch in rebatch_by_bytes(stream, _BATCH_BYTES):
        reported_metrics, _ = _compute_metrics(batch["text"], report)
        failure_masks = np.zeros(len(batch), np.int64)
        seconds = []
        for i, rule in enumerate(rules):
            # Each rule reuses the cached reported metrics, but none computed by other rules.
            metrics = reported_metrics.where(np.ones(len(batch), bool))
            start_time = time.thread_time()
            failure_masks |= rule.rejects(metrics).astype(np.int64) << i
            seconds.append((time.thread_time() - start_time) / len(batch))
        yield pa.record_batch(
            {"broken": failure_masks, "seconds": [seconds] * len(batch)}
        )


def order_rules(
    rules: Sequence[QualityRule], costs: Sequence[float], mask_counts: dict[int, int]
) -> tuple[CascadeStep, ...]:
    """Order rules greedily by the number of remaining texts rejected per unit cost.

    ``mask_counts`` maps each bitmask of failed rules to a text count. Ties go to the cheaper rule.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            i: sum(n for mask, n in mask_counts.items() if mask >> i & 1)
            for i in remaining
        }
        best = min(
            remaining, key=lambda i: (-rejections[i] / max(costs[i], 1e-12), costs[i])
        )
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejections[best] / max(sum(mask_counts.values()), 1),
            )
        )
        remaining.remove(best)
        mask_counts = {
            mask: n for mask, n in mask_counts.items() if not mask >> best & 1
        }
    return tuple(steps)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> tuple[CascadeStep, ...]:
    """Profile the rules on the executors using a uniform sample, and return the ordered steps.

    ``report`` lists the metrics that will be computed for every text regardless of the rules. For
    empty input, the rules keep their original order.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"a cascade has 1 to {MAX_RULES} rules")
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    totals = (
        sample.select(sanitized_text().alias("text"))
        .mapInArrow(
            partial(_profile_rules, rules, report),
            "broken bigint, seconds array<double>",
        )
        .groupBy("broken")
        .agg(
            count("*").alias("texts"),
            array(*(F.sum(col("seconds")[i]) for i in range(len(rules)))).alias(
                "seconds"
            ),
        )
        .collect()
    )
    n_texts = max(sum(row.texts for row in totals), 1)
    costs = [sum(row.seconds[i] for row in totals) / n_texts for i in range(len(rules))]
    return order_rules(rules, costs, {row.broken: row.texts for row in totals})


def first_rejections(metrics: Measures, rules: Sequence[QualityRule]) -> pa.Array:
    """Return the name of the first rule to reject each text. Later rules skip rejected texts."""
    names = np.full(len(metrics), None)
    active_indices = np.arange(len(metrics))
    for rule in rules:
        if len(active_indices) and (rejected := rule.rejects(metrics)).any():
            names[active_indices[rejected]] = rule.name
            active_indices = active_indices[~rejected]
            metrics = metrics.where(~rejected)
    return pa.array(names, pa.string())


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Add the metrics listed in ``report``, a ``kept`` flag and the ``rejected_by`` rule name.

    Null and empty texts have all counts 0, so the default rules reject them as too short. Each row
    is evaluated independently on its full text, including duplicates, and a value exactly at a
    threshold passes. Other columns are preserved unless they share a name with an output column.
    Empty input yields empty output. No shuffle is needed.
    """
    rules = [step.rule for step in steps]
    field_names = [*report, "kept", "rejected_by"]

    def evaluate_batches(stream: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(stream, _BATCH_BYTES):
            metrics, counts = _compute_metrics(texts, report)
            rejected_by = first_rejections(metrics, rules)
            yield pa.StructArray.from_arrays(
                [*counts, rejected_by.is_null(), rejected_by], field_names
            )

    fields = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_struct_fields(
        docs, map_column(sanitized_text(), evaluate_batches, ", ".join(fields))
    )
