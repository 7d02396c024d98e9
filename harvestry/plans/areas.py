"""Match area names in the crop source to country names in the temperature source.

To avoid pairwise comparison, each name generates a few match keys. Countries are reduced to one
row per key and joined to areas on those keys, so the cost is linear in the number of names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.columns import all_not_null, evaluate_once
from harvestry.functions.text import folded, strip_accents, strip_qualifier
from harvestry.operators.latest import get_latest_per_key
from harvestry.plans.dimensions import compute_yearly_mean_temperatures
from harvestry.plans.facts import area_to_country
from harvestry.storage.scratch import materialized

# Stop words: official titles and other words that don't distinguish one country from another.
TITLE_WORDS = (
    "and",
    "bolivarian",
    "commonwealth",
    "federal",
    "federated",
    "federation",
    "islamic",
    "kingdom",
    "mainland",
    "of",
    "plurinational",
    "principality",
    "republic",
    "state",
    "states",
    "the",
)

# Short names that differ by one letter or only share a prefix are usually different places.
_MIN_FUZZY_NAME_LENGTH = 7
_MIN_STEM_LENGTH = 5
_MAX_SUFFIX_LENGTH = 4

# Matches a subdivision listed under its parent country, e.g. "China, Hong Kong SAR".
_SUBDIVISION_PATTERN = r",(.*)\b(?:province|region|sar|territory)(?: of)?\s*$"

_MATCH_KEY_COLUMNS = ["strength", "match_kind", "key"]


def match_countries(crops: DataFrame, readings: DataFrame) -> DataFrame:
    """Match each area by ``exact`` name, then by normalized name (``plain``), else ``none``.

    Normalization ignores case, accents, punctuation and anything after a comma or bracket.
    """
    countries = readings.select("country").filter(all_not_null("country")).distinct()
    countries_by_base_name = (
        countries.withColumn("plain", _normalize_base_name(F.col("country")))
        .filter(F.col("plain") != "")
        .groupBy("plain")
        .agg(F.min("country").alias("alike"))
    )
    lookup_name = area_to_country(F.col("area"))
    match_kind = F.when(all_not_null("country"), "exact").when(
        all_not_null("alike"), "plain"
    )
    return (
        crops.select("area")
        .filter(all_not_null("area"))
        .distinct()
        .withColumn("plain", _normalize_base_name(lookup_name))
        .join(countries, lookup_name == F.col("country"), "left")
        .join(countries_by_base_name, "plain", "left")
        .select(
            "area",
            F.coalesce("country", "alike").alias("country"),
            match_kind.otherwise("none").alias("match_kind"),
        )
    )


def link_countries(crops: DataFrame, readings: DataFrame) -> DataFrame:
    """Link each area name to a country using the strongest matching rule. ``match_kind`` is:

    * ``exact``: the names are equal;
    * ``form``: they differ only in case, accents, spaces or punctuation;
    * ``title``: their words, including qualifiers, differ only in official titles or order;
    * ``part``: the area is listed as a subdivision whose name matches the country;
    * ``renamed``: the area's code also appears under a name with a high-confidence link;
    * ``qualifier``: one name is the other plus a qualifier after a comma or in brackets;
    * ``spelling``: the names are equal after deleting one letter from either or both;
    * ``stem``: ignoring titles, one name is the other plus a short suffix;
    * ``none``: there is no match, or the match is ambiguous.

    Qualifier, spelling and stem matches are fuzzy and only consider countries without a stronger
    link. They are flagged ``needs_review``, as are title or part links to a country whose own name
    is used by another area code. ``similarity`` scores the full names from 0 to 1.
    """
    area_codes = (
        crops.filter(all_not_null("area")).select("area", "area_code").distinct()
    )
    area_codes = materialized(
        area_codes.withColumn(
            "area_form", _normalize_name(area_to_country(F.col("area")))
        ),
        "areas",
    )
    areas = area_codes.drop("area_code").distinct()
    countries = readings.filter(all_not_null("country")).groupBy("country").count()
    countries = materialized(
        countries.withColumn("country_form", _normalize_name(F.col("country"))), "names"
    )

    name_links = materialized(
        _with_review_flag(_link_by_name(areas, countries), area_codes), "links"
    )
    strong_links = name_links.unionByName(_link_by_code(area_codes, name_links))
    unmatched_areas = areas.join(strong_links, "area", "left_anti")
    matched_countries = name_links.select(
        _normalize_name(F.col("country")).alias("country_form")
    )
    fuzzy_links = _link_by_fuzzy_match(
        unmatched_areas, countries.join(matched_countries, "country_form", "left_anti")
    )

    similarity = _levenshtein_similarity(
        F.col("area_form"), _normalize_name(F.col("country"))
    )
    match_kind = F.coalesce("match_kind", "guess_kind", F.lit("none"))
    return (
        areas.join(strong_links, "area", "left")
        .join(fuzzy_links, "area_form", "left")
        .withColumn("country", F.coalesce("country", "guess"))
        .select(
            "area",
            "country",
            match_kind.alias("match_kind"),
            similarity.alias("similarity"),
            F.coalesce("needs_review", all_not_null("guess")).alias("needs_review"),
        )
    )


def get_area_temperatures(links: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the yearly temperatures of each area's country, excluding links that need review."""
    trusted_links = links.filter(~F.col("needs_review"))
    return trusted_links.join(
        compute_yearly_mean_temperatures(readings), "country"
    ).select("area", "year", "country", "match_kind", "average_temperature")


def _link_by_name(areas: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each area's strongest ``exact``, ``form``, ``title`` or ``part`` link, if any."""
    area = area_to_country(F.col("area"))
    country = F.col("country")
    subdivision = F.regexp_extract(strip_accents(area), _SUBDIVISION_PATTERN, 1)
    area_keys = areas.select("area", F.inline(_name_keys(area, subdivision)))
    country_keys = _resolve_unambiguous_keys(
        countries.select("*", F.inline(_name_keys(country, country)))
    )
    matches = area_keys.join(country_keys, _MATCH_KEY_COLUMNS).drop(
        "key", "country_form"
    )
    return materialized(
        get_latest_per_key(matches, ["area"], ["strength"]).drop("strength"), "links"
    )


def _with_review_flag(links: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Add ``needs_review``, true when the country's own name is used only by other area codes."""
    is_direct_match = F.col("match_kind").isin("exact", "form")
    links_with_codes = links.join(area_codes.select("area", "area_code"), "area")
    direct_matches = links_with_codes.filter(
        is_direct_match & all_not_null("area_code")
    ).select("country", "area_code")
    direct_matches = direct_matches.distinct().withColumn("is_bearer", F.lit(True))
    matched_countries = direct_matches.select(
        "country", F.lit(True).alias("is_borne")
    ).distinct()
    has_conflict = (
        (F.count("is_borne") > 0) & (F.count("is_bearer") == 0) & ~is_direct_match
    )
    return (
        links_with_codes.join(direct_matches, ["country", "area_code"], "left")
        .join(matched_countries, "country", "left")
        .groupBy(*links.columns)
        .agg(has_conflict.alias("needs_review"))
    )


def _link_by_code(area_codes: DataFrame, name_links: DataFrame) -> DataFrame:
    """Link unmatched names whose area codes resolve to a single country under other names."""
    min_max_aggs = (F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    linked_codes = area_codes.join(
        name_links.filter(~F.col("needs_review")), "area"
    ).withColumns({"lowest": F.col("country"), "highest": F.col("country")})
    return (
        area_codes.join(name_links, "area", "left_anti")
        .join(linked_codes.groupBy("area_code").agg(*min_max_aggs), "area_code")
        .groupBy("area")
        .agg(*min_max_aggs)
        .filter(F.col("lowest") == F.col("highest"))
        .select(
            "area",
            F.col("lowest").alias("country"),
            F.lit("renamed").alias("match_kind"),
        )
        .withColumn("needs_review", F.lit(False))
    )


def _link_by_fuzzy_match(areas: DataFrame, countries: DataFrame) -> DataFrame:
    """Link unmatched areas and countries one-to-one on fuzzy keys that are unique on each side."""
    country_keys = materialized(
        _resolve_unambiguous_keys(_with_fuzzy_keys(countries, "country")), "keys"
    )
    matches = (
        _with_fuzzy_keys(areas, "area")
        .join(country_keys, _MATCH_KEY_COLUMNS)
        .groupBy(*country_keys.columns)
        .agg(F.min("area_form").alias("area_form"), F.max("area_form").alias("rival"))
        .filter(F.col("area_form") == F.col("rival"))
        .withColumn(
            "similarity",
            _levenshtein_similarity(F.col("area_form"), F.col("country_form")),
        )
    )
    for key_column in ("area_form", "country_form"):
        matches = get_latest_per_key(matches, [key_column], ["strength", "similarity"])
    return matches.select(
        "area_form",
        F.col("country").alias("guess"),
        F.col("match_kind").alias("guess_kind"),
    )


def _resolve_unambiguous_keys(country_keys: DataFrame) -> DataFrame:
    """Return the keys that map to exactly one country, with its most frequent spelling."""
    return (
        country_keys.filter(all_not_null("key"))
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(
            F.max_by("country", F.struct("count", "country")).alias("country"),
            F.min("country_form").alias("country_form"),
            F.max("country_form").alias("rival"),
        )
        .filter(F.col("country_form") == F.col("rival"))
        .drop("rival")
    )


def _significant_words(name: Column) -> Column:
    """Tokenize a full name and remove title words, preserving word order."""
    cleaned_name = F.regexp_replace(strip_accents(name), r"\bunited\s+republic\b", "")
    stop_words = F.split(F.lit(" ".join(["", *TITLE_WORDS])), " ")
    words = F.array_except(F.split(cleaned_name, r"[^\p{L}\p{N}]+"), stop_words)
    # Several country names reduce to just "united" once their titles are removed.
    return F.when(~F.array_join(words, "").isin("", "united"), words)


def _token_sort_key(name: Column) -> Column:
    return F.array_join(F.sort_array(_significant_words(name)), " ")


def _name_keys(name: Column, subdivision: Column) -> Column:
    return F.array(
        _key(7, "exact", name),
        _key(6, "form", _normalize_name(name)),
        _key(5, "title", _token_sort_key(name)),
        _key(4, "part", _token_sort_key(subdivision)),
    )


def _with_fuzzy_keys(names: DataFrame, name_column: str) -> DataFrame:
    """Explode each name into keys for its full, truncated and single-deletion variants.

    Keys are tagged so that a truncated name only matches full names on the other side of the join.
    """
    full_tag, truncated_tag = map(F.lit, "<>" if name_column == "area" else "><")
    name = F.col(name_column)
    normalized = F.col(f"{name_column}_form")
    letters = F.col("letters")

    def stem_key(tag: Column, suffix_length: int) -> Column:
        length = F.length(letters) - suffix_length
        return F.when(
            length >= _MIN_STEM_LENGTH, F.concat(tag, F.left(letters, length))
        )

    def deletion_key(position: Column) -> Column:
        variant = F.overlay(normalized, F.lit(""), position, 1)
        return _key(
            2,
            "spelling",
            F.when(F.length(normalized) >= _MIN_FUZZY_NAME_LENGTH, variant),
        )

    keys = F.array(
        _key(3, "qualifier", F.concat(full_tag, _token_sort_key(name))),
        _key(
            3,
            "qualifier",
            F.concat(truncated_tag, _token_sort_key(strip_qualifier(name))),
        ),
        _key(1, "stem", stem_key(full_tag, 0)),
        *(
            _key(1, "stem", stem_key(truncated_tag, suffix_length))
            for suffix_length in range(1, _MAX_SUFFIX_LENGTH + 1)
        ),
    )
    # Deleting at the position past the end yields the unchanged normalized name.
    deletion_keys = F.transform(
        F.sequence(F.lit(1), F.length(normalized) + 1), deletion_key
    )
    names_with_letters = names.withColumn(
        "letters", F.array_join(_significant_words(name), "")
    )
    return names_with_letters.select(
        *names.columns, F.inline(F.concat(keys, deletion_keys))
    )


def _key(strength: int, match_kind: str, key: Column) -> Column:
    return F.struct(
        F.lit(strength).alias("strength"),
        F.lit(match_kind).alias("match_kind"),
        key.alias("key"),
    )


def _normalize_base_name(name: Column) -> Column:
    # Without evaluate_once, Spark would normalize every source row instead of each distinct name.
    return evaluate_once(folded(strip_qualifier(name)))


def _normalize_name(name: Column) -> Column:
    """Normalize a name for matching. Names without Latin letters are returned unchanged."""
    return F.coalesce(F.nullif(folded(name), F.lit("")), name)


def _levenshtein_similarity(left: Column, right: Column) -> Column:
    max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
    return 1 - F.levenshtein(left, right) / max_length
