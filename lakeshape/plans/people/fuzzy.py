"""Fuzzy matching of applicants to contacts, tolerant of misspelt names and changed e-mail addresses.

Name, e-mail address and telephone are each compared at one of four match levels, and the resulting match pattern is
the only evidence used. Every contact is indexed under a blocking key for each pattern it could match with. Joining on
these keys therefore finds exactly the same best patterns as a full pairwise comparison, and all contacts sharing such
a key are tied. Contacts are aggregated per key rather than listed, so a placeholder address or a common name produces
one row and can't hide a better match.

Each pattern's match probability is learnt from the applicants whose application carries a CRM id.

All joins use a shuffle. Both sides grow with the number of people, and their compressed or estimated sizes understate
the driver memory that a broadcast would need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.functions.keys import email_key, name_words, phone_key
from lakeshape.operators.joins import link_records, lookup
from lakeshape.operators.labels import decode_enum
from lakeshape.operators.learning import FeatureColumns, OutcomeModel
from lakeshape.operators.ranking import last_per_key
from lakeshape.plans.people.identity import build_id_link_rules
from lakeshape.sources import open_tables
from lakeshape.sources.tables import EntitySource
from lakeshape.storage import materialize, new_scratch_path

MIN_PROBABILITY = 0.5

# Match levels, which double as scores. A field that is missing on either side is UNKNOWN.
SAME, SIMILAR, UNKNOWN, DIFFERENT = 2, 1, 0, -1

_LEVEL_NAMES = {SAME: "same", SIMILAR: "similar", DIFFERENT: "different"}
_MATCH_LEVEL_COLUMNS = ("name_match", "email_match", "phone_match")
_MODEL_FEATURES = FeatureColumns(
    categories=("outdone", *_MATCH_LEVEL_COLUMNS), numbers=("net_agreement",)
)

_NAME_AND_CHANNEL_MATCH = "name_match > 0 AND greatest(email_match, phone_match) > 0"

# Tied contacts are treated as duplicates of one person only if both the name and a channel (e-mail or phone) match.
_IS_PLAUSIBLE_MATCH = (
    f"IF(ambiguous, {_NAME_AND_CHANNEL_MATCH}, name_match > 0 OR net_agreement > 0)"
)

# Fallback rule for when the training data lacks positive or negative examples.
_IS_STRONG_MATCH = f"({_NAME_AND_CHANNEL_MATCH}) OR (name_match > 0 AND least(email_match, phone_match) >= 0)"


def _word_hash_sql(word_sql: str) -> str:
    return f"CAST(IF({word_sql} = '', 0, xxhash64({word_sql})) AS decimal(38,0))"


def _normalize_match_fields(people: DataFrame, id_column: str) -> DataFrame:
    """Normalize each field for exact matching and derive the columns used for approximate matching.

    ``name`` is the sum of the hashes of its ``words``, which ignores word order and counts repeats. ``mailbox`` holds
    the letters before the '@', so it still matches after a change of e-mail provider.
    """
    name_hash_sql = f"aggregate(words, CAST(0 AS decimal(38,0)), (sum, word) -> sum + {_word_hash_sql('word')})"
    mailbox = F.regexp_replace(F.substring_index("email", "@", 1), r"\P{L}+", "")
    return (
        people.select(
            id_column,
            name_words("full_name"),
            email_key("email_address"),
            phone_key("telephone"),
        )
        .toDF(id_column, "words", "email", "phone")
        .withColumn("name", F.expr(name_hash_sql))
        .withColumns(
            {"name": F.expr("nullif(name, 0)"), "mailbox": F.nullif(mailbox, F.lit(""))}
        )
        .withColumn("spelling", F.xxhash64("words"))
    )


def _name_variants() -> Column:
    """Hash each variant of a name with at most one letter or space deleted. Names one typo apart share a ``variant``.

    ``any_order`` flags the variants that keep their spaces and so don't depend on word order.
    """

    def variants_sql(hash_deltas: str, any_order: bool) -> str:
        hashes = f"array_remove(transform(array_distinct({hash_deltas}), change -> name + change), 0)"
        return f"transform({hashes}, other -> struct(xxhash64({SIMILAR}, other) AS variant, {any_order} AS any_order))"

    shortened_hash = _word_hash_sql("overlay(word, '', at, 1)")
    concat_delta = (
        f"{_word_hash_sql('words[n] || word')} - {_word_hash_sql('words[n]')}"
    )
    letter_deletions = f"transform(sequence(1, length(word)), at -> {shortened_hash} - {_word_hash_sql('word')})"
    space_deletions = f"transform(filter(words, (word, n) -> n > 0), (word, n) -> {concat_delta} - {_word_hash_sql('word')})"
    any_order_deltas = (
        f"concat(array(0), flatten(transform(words, word -> {letter_deletions})))"
    )
    return F.expr(
        f"concat({variants_sql(any_order_deltas, True)}, {variants_sql(space_deletions, False)})"
    )


def _build_name_links(applicants: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build ``similar_names``, the blocking terms that link each distinct spelling to similar names on the other side.

    Most variants don't link two different names and yield no term. If a variant's contacts are exactly those with one
    name, applicants look up that name's key instead. This leaves few variants to combine with e-mail and phone terms.
    """
    name_columns = ("spelling", "name", "words")
    people = applicants.selectExpr("true AS asking", *name_columns).union(
        contacts.selectExpr("false", *name_columns)
    )
    names = (
        people.filter("name IS NOT NULL")
        .distinct()
        .withColumn("name_key", F.xxhash64(F.lit(SAME), "name"))
    )
    variants = names.select(
        "asking", "spelling", "name_key", F.inline_outer(_name_variants())
    )
    # Window partitions stay small even for common names: each holds only the distinct names one edit from a variant.
    window = Window.partitionBy("variant")
    is_contact = ~F.col("asking")
    variant_stats = {
        "lowest": F.min(F.when(is_contact, F.col("name_key"))).over(window),
        "highest": F.max(F.when(is_contact, F.col("name_key"))).over(window),
        "by_all_bearers": F.max(is_contact & F.col("any_order")).over(window),
        "joins": F.max("asking").over(window)
        & (F.min("name_key").over(window) < F.max("name_key").over(window)),
    }
    return (
        variants.withColumns(variant_stats)
        .withColumn("one_name", F.expr("lowest = highest AND by_all_bearers"))
        .filter(
            "joins AND IF(asking, lowest < highest OR lowest != name_key, NOT one_name)"
        )
        .groupBy("asking", "spelling")
        .agg(F.expr("collect_set(IF(one_name, lowest, variant)) AS similar_names"))
    )


def _blocking_terms(value: str, similar_terms: str, asking: bool) -> Column:
    """Build a ``level`` and blocking ``term`` for each way a field can match. Equal terms imply at least that level."""

    def term_sql(level: int, *parts: object) -> str:
        return (
            f"struct({level} AS level, xxhash64({', '.join(map(str, parts))}) AS term)"
        )

    wildcard = term_sql(DIFFERENT, DIFFERENT)
    missing = term_sql(UNKNOWN, UNKNOWN)
    # A null applicant field is UNKNOWN against every contact; a non-null one only against contacts where it is null.
    null_terms = [term_sql(UNKNOWN, DIFFERENT)] if asking else [wildcard, missing]
    base_terms = [term_sql(SAME, SAME, value), wildcard, *([missing] if asking else [])]
    similar_terms = (
        f"transform({similar_terms}, term -> struct({SIMILAR} AS level, term AS term))"
    )
    return F.expr(
        f"IF({value} IS NULL, array({', '.join(null_terms)}), concat(array({', '.join(base_terms)}), {similar_terms}))"
    )


def _build_blocking_keys(
    people: DataFrame, name_links: DataFrame, id_column: str, asking: bool
) -> DataFrame:
    """Return one row per person and combination of blocking terms, with its ``search_key`` and match levels."""
    mailbox_terms = (
        f"transform(array_compact(array(mailbox)), box -> xxhash64({SIMILAR}, box))"
    )
    terms = lookup(
        people, name_links.filter(F.col("asking") == asking).hint("merge"), "spelling"
    ).select(
        id_column,
        _blocking_terms("name", "coalesce(similar_names, array())", asking).alias(
            "name_match"
        ),
        _blocking_terms("email", mailbox_terms, asking).alias("email_match"),
        _blocking_terms("phone", "CAST(array() AS array<bigint>)", asking).alias(
            "phone_match"
        ),
    )
    # Rebalance first, because exploding the combinations turns each row into dozens.
    terms = terms.hint("rebalance")
    for field in _MATCH_LEVEL_COLUMNS:
        terms = terms.withColumn(field, F.explode_outer(field))
    levels = (F.col(field)["level"].alias(field) for field in _MATCH_LEVEL_COLUMNS)
    return terms.select(
        id_column,
        F.xxhash64(*(f"{field}.term" for field in _MATCH_LEVEL_COLUMNS)).alias(
            "search_key"
        ),
        *levels,
    )


def find_best_match_patterns(applicants: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return each applicant's Pareto-optimal match patterns across name, e-mail address and telephone.

    ``person_id`` is the contact with that pattern. If there are several, it is the lowest, and ``ambiguous`` is true.
    """
    any_field_matches = F.greatest(*_MATCH_LEVEL_COLUMNS) > UNKNOWN
    applicants = _normalize_match_fields(applicants, "person_id_oa")
    contacts = _normalize_match_fields(contacts, "person_id")
    name_links = materialize(_build_name_links(applicants, contacts))
    contacts_by_key = (
        _build_blocking_keys(contacts, name_links, "person_id", asking=False)
        .filter(any_field_matches)
        .groupBy("search_key")
    )
    contact_index = contacts_by_key.agg(
        F.min("person_id").alias("lowest"), F.max("person_id").alias("highest")
    )
    applicant_keys = _build_blocking_keys(
        applicants, name_links, "person_id_oa", asking=True
    ).filter(any_field_matches)
    # Force a sort-merge join: Spark estimates the keys' size from their source columns and would broadcast them.
    patterns = (
        lookup(
            applicant_keys, contact_index.hint("merge"), "search_key", "inner", hot=True
        )
        .groupBy("person_id_oa", *_MATCH_LEVEL_COLUMNS)
        .agg(
            F.min("lowest").alias("person_id"),
            F.expr("min(lowest) < max(highest) AS ambiguous"),
        )
        .withColumn("net_agreement", F.expr(" + ".join(_MATCH_LEVEL_COLUMNS)))
    )
    # An applicant has at most 4 * 4 * 3 patterns.
    patterns_by_applicant = patterns.groupBy("person_id_oa").agg(
        F.collect_list(F.struct(patterns.columns[1:])).alias("found")
    )
    at_least_as_good = " AND ".join(
        f"other.{field} >= {field}" for field in _MATCH_LEVEL_COLUMNS
    )
    return (
        patterns_by_applicant.select("*", F.inline("found"))
        .filter(
            f"NOT exists(found, other -> {at_least_as_good} AND other.net_agreement > net_agreement)"
        )
        .withColumn("outdone", F.expr("net_agreement < array_max(found.net_agreement)"))
        .drop("found")
    )


def _filter_accepted_matches(
    candidates: DataFrame, training_filter: Column, min_probability: float
) -> DataFrame:
    # Exclude ties from training, so that the model doesn't depend on the order of contact ids.
    examples = candidates.filter(training_filter).filter("NOT ambiguous")
    is_correct = F.expr("person_id = linked_id")
    if not examples.agg(F.bool_or(is_correct) & F.bool_or(~is_correct)).first()[0]:
        return candidates.filter(_IS_STRONG_MATCH).withColumn(
            "match_probability", F.lit(None).cast("double")
        )
    model_path = new_scratch_path(examples.sparkSession, "model")
    model = OutcomeModel.train(
        _MODEL_FEATURES,
        examples.filter("linked_id IS NOT NULL"),
        is_correct,
        model_path,
    )
    return model.score(candidates, "match_probability").filter(
        F.col("match_probability") >= min_probability
    )


def match_applicants(
    tables: EntitySource,
    training_filter: Column,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return every applicant with its id-linked contact (``linked_id``) and its most probable match (``person_id``).

    The model is trained only on the linked applicants that satisfy ``training_filter``.
    """
    linked = link_records(
        tables.entity("applicant"),
        build_id_link_rules(tables),
        "linked_id",
        "link_rule",
    )
    applicants = materialize(linked.select("person_id_oa", "linked_id")).hint("merge")
    patterns = find_best_match_patterns(
        tables.entity("applicant"), tables.entity("contact")
    )
    accepted = _filter_accepted_matches(
        materialize(patterns.join(applicants, "person_id_oa")),
        training_filter,
        min_probability,
    )
    best_matches = last_per_key(
        accepted.filter(_IS_PLAUSIBLE_MATCH),
        "person_id_oa",
        ["match_probability", "net_agreement", *_MATCH_LEVEL_COLUMNS],
    )
    return applicants.join(best_matches.drop("linked_id"), "person_id_oa", "left")


def fuzzy_applicant_match(
    spark: SparkSession, source: str, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the most probable contact and its match levels for each applicant that isn't linked by a CRM id.

    All columns except ``person_id_oa`` are null when no contact reaches ``min_probability``. If the linked applicants
    aren't enough to train a model, the probability is null and a fallback rule applies: the name must match, and
    either the e-mail or phone matches too or neither differs.
    """
    matches = match_applicants(
        open_tables(spark, source), F.lit(True), min_probability
    ).filter("linked_id IS NULL")
    level_labels = (
        decode_enum(field, _LEVEL_NAMES).alias(field) for field in _MATCH_LEVEL_COLUMNS
    )
    return matches.select(
        "person_id_oa", "person_id", "match_probability", *level_labels, "ambiguous"
    )


def fuzzy_match_quality(
    spark: SparkSession,
    source: str,
    min_probability: float = MIN_PROBABILITY,
    held_out_share: float = 0.25,
) -> DataFrame:
    """Compute the matcher's precision and recall on a holdout set of id-linked applicants."""
    is_held_out = F.xxhash64("person_id_oa") / 2.0**64 + 0.5 < held_out_share
    matches = match_applicants(
        open_tables(spark, source), ~is_held_out, min_probability
    )
    return (
        matches.filter(F.isnotnull("linked_id") & is_held_out)
        .selectExpr(
            "count(*) AS held_out",
            "count(person_id) AS matched",
            "count_if(person_id = linked_id) AS correct",
        )
        .selectExpr(
            "*",
            "try_divide(correct, matched) AS precision",
            "try_divide(correct, held_out) AS recall",
        )
    )
