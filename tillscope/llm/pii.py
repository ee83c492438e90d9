"""Detection and masking of personally identifiable information (PII).

Regular expressions detect email and IP addresses, card numbers and international phone numbers. In
the remaining text, a semi-Markov conditional random field jointly predicts the boundaries and types
of other entities: names, addresses, birth dates, ID, account and local phone numbers, obfuscated
email addresses and secrets. Each text is read once in full, with no shuffle.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm import semi_markov
from tillscope.llm.corpus import (
    BLOCK_CHARACTERS,
    bounded_sample,
    map_texts,
    select_texts,
)
from tillscope.llm.pii_examples import generate_synthetic_examples
from tillscope.llm.pii_patterns import Span, find_pattern_spans
from tillscope.llm.segments import TokenizerTables, tables
from tillscope.llm.semi_markov import SegmentModel

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
RESULT_SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"
PROSE_CHARACTERS = 2000


def train(labeled: DataFrame, max_rows: int = 20_000) -> SegmentModel:
    """Train a model on at most ``max_rows`` labeled sentences with ``text`` and ``spans``."""
    non_null = labeled.filter(F.col("text").isNotNull()).select("text", "spans")
    rows = bounded_sample(non_null, "text", max_rows).collect()
    spans = [[Span(s.kind, s.start, s.end) for s in row.spans or []] for row in rows]
    return semi_markov.fit(
        tables(), [(row.text, row_spans) for row, row_spans in zip(rows, spans)]
    )


def train_default_model(
    docs: DataFrame, num_examples: int = 6000, max_docs: int = 300
) -> SegmentModel:
    """Train a model on synthetic entities embedded in text from at most ``max_docs`` documents."""
    truncated = select_texts(docs).withColumn(
        "text", F.left("text", F.lit(PROSE_CHARACTERS))
    )
    texts = [
        row.text for row in bounded_sample(truncated, "doc_id", max_docs).collect()
    ]
    return semi_markov.fit(tables(), generate_synthetic_examples(texts, num_examples))


def masked(text: str, spans: list[Span]) -> str:
    """Replace each span with ``<kind>``. Overlapping spans are merged and use the first's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        parts += [text[cursor:start], f"<{kind}>"] if start >= cursor else []
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_spans(
    known: TokenizerTables,
    model: SegmentModel,
    mask: bool,
    ids: pa.Array,
    texts: list[str],
) -> pa.RecordBatch:
    pattern_spans = [find_pattern_spans(text) for text in texts]
    spans = [
        matched + predicted
        for matched, predicted in zip(
            pattern_spans, model.find(known, texts, pattern_spans)
        )
    ]
    columns = {"doc_id": ids, "spans": pa.array(spans, SPANS_TYPE)}
    if mask:
        columns["text"] = pa.array(map(masked, texts, spans), pa.string())
    return pa.record_batch(columns)


def find_personal_data(
    docs: DataFrame, model: SegmentModel, mask: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, exclusive ``end``).

    Offsets are in code points. Regex spans come first, ordered by kind and start, and may overlap
    each other. Model spans follow, ordered by start, and overlap no other span. Empty texts have no
    spans. If ``mask`` is true, also return ``text`` with each span replaced by a placeholder.
    """
    schema = f"{RESULT_SCHEMA}, text string" if mask else RESULT_SCHEMA
    return map_texts(
        docs,
        partial(_detect_spans, tables(), model, mask),
        schema,
        2 * BLOCK_CHARACTERS,
    )
