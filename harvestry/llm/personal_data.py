"""Detect personal data (PII) by bootstrapping from seed entities, using only Spark SQL.

Well-formed e-mail and IP addresses, card and phone numbers are the seeds. Their context words
become lexical patterns, which link to every identifier seen in the same context. Patterns and
identifiers are scored alternately on that graph: a pattern by the share of its identifiers known
to be of one kind, and a new identifier by its highest-confidence pattern.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.spans import PATTERN_EVIDENCE, SPANS_SCHEMA, sort_spans
from harvestry.llm.tables import select_texts_by_id, materialize

# Regex for each kind of seed. Possessive quantifiers and lookbehinds don't change the matches, but
# keep matching linear-time and avoid recursion on very long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\w@.%+-])"
    r"(?:\+?\(?[0-9]++(?:[ ().-]{1,2}[0-9]++){1,8}+(?![\p{L}\w@-])"
    r"|(?=[\p{L}_.%+-]*+[0-9@])[\p{L}\w@.%+-]*[\p{L}\w])"
)
_IDENTIFIER_LENGTHS = 6, 64

# Context is the words and label separators within this distance, up to a newline, digit or at sign.
_CONTEXT_CHARS = 60
_CONTEXT_TOKEN_PATTERN = r"\p{L}+|[:=#]"

# Weight of an unclassified identifier against a pattern; one of a different kind has weight 1.
_CONFIDENCE_PENALTY = 0.25


def find_personal_data(
    docs: DataFrame,
    *,
    seeds: DataFrame | None = None,
    rounds: int = 3,
    min_support: int = 5,
    min_confidence: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of personal data in each full text, sorted by position.

    Seeds are the leftmost non-overlapping matches of each of ``SEED_PATTERNS`` that are valid:
    octets up to 255 for IPs, 14 to 19 digits and the Luhn check for cards, and 10 to 15 digits for
    phones. ``seeds`` can add known identifiers as ``kind`` and ``value``. In each of up to
    ``rounds`` iterations, a pattern is trusted if at least ``min_support`` distinct identifiers of
    one kind give it ``min_confidence``. Identifiers it finds are reported wherever they don't
    overlap a seed match, with the pattern as ``evidence``. Iteration stops early only when no score
    changes.

    Null or empty texts have no spans. Duplicate texts add no support. Ties between kinds go to the
    last alphabetically. Rows with a null id are dropped, and duplicate ids keep the greatest text.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts_by_id(docs, id_col, text_col)
    mentions = materialize(_extract_mentions(texts), "mentions")
    seed_matches = mentions.filter("kind IS NOT NULL")
    candidates = mentions.filter("kind IS NULL")

    entities = seed_matches.select("value", "kind")
    if seeds is not None:
        entities = entities.unionByName(seeds.select("value", "kind").dropna())
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    edges = materialize(edges, "pattern-graph")
    known_entities = _bootstrap(edges, entities, rounds, min_support, min_confidence)

    discovered = candidates.drop("kind").join(known_entities, "value")
    findings = seed_matches.withColumn("evidence", F.lit(PATTERN_EVIDENCE)).unionByName(
        discovered, True
    )
    spans = F.collect_list(F.struct("start", "end", "kind", "evidence"))
    findings = findings.groupBy("doc_id").agg(
        sort_spans(spans, SEED_PATTERNS).alias("spans")
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans")
    return (
        texts.select("doc_id").join(findings, "doc_id", "left").select("doc_id", spans)
    )


def _bootstrap(
    edges: DataFrame,
    entities: DataFrame,
    rounds: int,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Return seed and discovered entities as ``value``, ``kind``, ``confidence``, ``evidence``."""
    # Decimal sums are order-independent, so comparisons at the threshold are deterministic.
    decimal_type = "decimal(7,6)"
    seeds = entities.groupBy("value").agg(F.max("kind").alias("kind"))
    seeds = seeds.withColumns(
        {"confidence": F.lit(1).cast(decimal_type), "evidence": F.lit("seed")}
    )
    known_entities = seeds = materialize(seeds, "seeds")
    discovered = seeds.limit(0)
    for _ in range(rounds):
        votes = edges.join(known_entities, "value", "left").groupBy("pattern", "kind")
        votes = votes.agg(
            F.sum("confidence").alias("votes"), F.count("*").alias("support")
        )
        weight = F.when(F.col("kind").isNull(), _CONFIDENCE_PENALTY).otherwise(
            1.0
        ) * F.col("support")
        patterns = votes.groupBy("pattern").agg(
            F.max(F.struct("votes", "kind", "support")).alias("best"),
            F.sum(weight).alias("weight"),
        )
        confidence = (F.col("best.votes") / (F.col("weight") + 1)).cast(decimal_type)
        supported = patterns.filter(F.col("best.support") >= min_support)
        trusted = supported.filter(confidence >= min_confidence)
        trusted = trusted.select("pattern", "best.kind", confidence.alias("confidence"))

        matches_by_value = edges.join(
            materialize(trusted, "trusted-patterns"), "pattern"
        ).groupBy("value")
        best_match = F.max(
            F.struct("confidence", "kind", F.col("pattern").alias("evidence"))
        )
        scored = matches_by_value.agg(best_match.alias("best")).select(
            "value", "best.*"
        )
        prev_discovered = discovered
        discovered = materialize(scored.join(seeds, "value", "left_anti"), "discovered")
        known_entities = seeds.unionByName(discovered)
        # Compare full rows: higher confidences alone may qualify another pattern in the next round.
        if _have_same_rows(discovered, prev_discovered):
            break
    return known_entities


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, assuming neither has duplicates."""
    combined = left.unionByName(right)
    return combined.groupBy(*combined.columns).count().filter("count = 1").isEmpty()


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seed matches and candidate identifiers (null ``kind``) with their context patterns."""
    scans = [
        F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("value"),
            F.split("text", pattern).alias("before"),
        )
        for kind, pattern in {**SEED_PATTERNS, None: _IDENTIFIER_PATTERN}.items()
    ]
    scanned = texts.filter(F.col("text").rlike("[0-9@]")).select(
        "doc_id", F.inline(F.array(*scans))
    )
    text_after = F.slice("before", 2, F.size("value")).alias("after")
    segments = F.posexplode(F.arrays_zip("value", "before", text_after)).alias(
        "number", "piece"
    )
    matches = scanned.select("doc_id", "kind", segments).filter(
        "piece.value IS NOT NULL"
    )
    matches = matches.select(
        "doc_id",
        "kind",
        "number",
        "piece.value",
        (F.length("piece.before") + F.length("piece.value")).alias("advance"),
        _nearest_tokens(
            F.reverse(F.right("piece.before", F.lit(_CONTEXT_CHARS)))
        ).alias("left"),
        _nearest_tokens(F.left("piece.after", F.lit(_CONTEXT_CHARS))).alias("right"),
    )

    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("number"))
    spans = matches.repartition("doc_id").withColumn("end", end.cast("int"))
    spans = spans.withColumn("start", F.col("end") - F.length("value")).filter(
        _is_valid_for_kind()
    )

    is_seed = F.col("kind").isNotNull()
    doc_window = Window.partitionBy("doc_id")
    seed_end = F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
    seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (seed_end > F.col("start")) | (seed_start < F.col("end"))
    mentions = spans.withColumn(
        "stays", is_seed | ~F.coalesce(overlaps_seed, F.lit(False))
    ).filter("stays")
    return mentions.select(
        "doc_id", "start", "end", "kind", "value", _context_patterns().alias("patterns")
    )


def _nearest_tokens(context: Column) -> Column:
    adjacent_text = F.lower(F.regexp_extract(context, r"^[^0-9@\n]*", 0))
    return F.slice(
        F.regexp_extract_all(adjacent_text, F.lit(_CONTEXT_TOKEN_PATTERN), 0), 1, 2
    )


def _context_patterns() -> Column:
    """Build the context trigrams that contain a mention, with ``_`` as its placeholder."""
    left_tokens = [F.reverse(F.get("left", index)) for index in (1, 0)]
    tokens = [*left_tokens, F.lit("_"), F.get("right", 0), F.get("right", 1)]
    space = F.lit(" ")
    trigrams = (
        F.concat(a, space, b, space, c)
        for a, b, c in zip(tokens, tokens[1:], tokens[2:])
    )
    return F.array_compact(F.array(*trigrams))


def _is_valid_for_kind() -> Column:
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda n: n.try_cast("int") <= 255),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(14, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(F.length(value).between(*_IDENTIFIER_LENGTHS))
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    weighted = F.transform(
        reversed_digits, lambda digit, index: digit * (1 + index % 2)
    )
    digit_sums = F.transform(weighted, lambda n: F.when(n > 9, n - 9).otherwise(n))
    return F.aggregate(digit_sums, F.lit(0), lambda total, n: total + n) % 10 == 0
