import random
import time

from pyspark.sql import functions as F

from harvestry.llm.spans import SPANS_SCHEMA, redact_spans


def redact_with_spark(spark, cases):
    rows = [
        (text, [(*span, "kind", "pattern") for span in spans]) for text, spans in cases
    ]
    df = spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
    return [
        row[0]
        for row in df.select(redact_spans(F.col("text"), F.col("spans"), "#")).collect()
    ]


def redact_with_python(text, spans):
    parts, max_end = [], 0
    for start, end in sorted(spans):
        if start >= max_end:
            parts += [text[max_end:start], "#"]
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]


def test_redacts_nested_adjacent_and_unsorted_spans(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab é\ufeff\0\U0001f33e", k=20)) for _ in range(400)]
    cases = []
    for text in texts:
        starts = rng.choices(range(20), k=rng.randrange(6))
        cases.append(
            (text, [(start, min(start + rng.randint(1, 8), 20)) for start in starts])
        )
    assert redact_with_spark(spark, cases) == [
        redact_with_python(*case) for case in cases
    ]


def test_long_text_is_not_rescanned_per_span(spark):
    line, count = "é" * 40 + "1234567890", 50_000
    spans = [(50 * i + 40, 50 * i + 50) for i in range(count)]
    start_time = time.monotonic()
    assert redact_with_spark(spark, [(line * count, spans)]) == [
        ("é" * 40 + "#") * count
    ]
    assert time.monotonic() - start_time < 60
