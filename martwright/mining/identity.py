"""Identity resolution: find accounts that belong to the same person.

Deterministic matching treats an identical email or phone as conclusive, so each account only needs a link to
the lowest id with that key. Fuzzy matches need scoring, so all accounts that share a blocking key are
compared. Blocking keys always combine two fields; a name or address is never a key on its own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from martwright.functions.text import (
    fold_letters,
    one_deletion_variants,
    segment_keys,
    edit_similarity,
    strip_padding,
)
from martwright.operators.dedupe import find_duplicate_keys
from martwright.operators.graph import connected_components
from martwright.operators.joins import lookup
from martwright.runtime.scratch import materialize

MIN_PHONE_DIGITS = 7

# Prior odds that an account has a duplicate, and odds that duplicates spell the name differently.
TWIN_ODDS = 0.05
MISSPELLING_ODDS = 0.1
# Some accounts have only a surname, and a surname match at the same address is usually a relative.
SURNAME_ONLY_ODDS = 0.01

# Blocking keys with more accounts than this are compared in tiles of about this many accounts per side.
ACCOUNTS_PER_TILE = 256

# This rule overlaps heavily with the stricter ones, so it is reported only when it is the sole evidence.
LOOSEST_RULE = "LIKE_NAME_LIKE_ADDRESS"


class FieldComparison(NamedTuple):
    """A field's similarity threshold and the match odds multipliers applied when it is or is not met."""

    min_similarity: float
    if_alike: float
    if_unlike: float


# Addresses and phones change, so a mismatch is weak evidence. The mailbox (email local part) usually repeats the name.
FIELD_COMPARISONS = {
    "address": FieldComparison(0.85, 10_000, 0.5),
    "phone": FieldComparison(0.8, 1_000, 0.9),
    "mailbox": FieldComparison(1, 10, 0.9),
}


def normalize_email() -> Column:
    return nullif(lower(strip_padding("email")), lit(""))


def normalize_phone() -> Column:
    """Return the digits of the phone number, or null if it is too short or an all-zero placeholder."""
    digits = regexp_replace("phone", "[^0-9]", "")
    return when((length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits)


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Cluster accounts linked by a shared email or phone, directly or transitively."""
    contacts = materialize(
        accounts.select(
            "customer_id",
            normalize_email().alias("email"),
            normalize_phone().alias("phone"),
        )
    )
    links = _link_to_min_id(
        contacts.unpivot("customer_id", ["email", "phone"], "rule", "key")
    )
    edges = links.select("customer_id", "matched_customer_id")
    components = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return contacts.join(
        lookup(components, cluster_sizes, "cluster_id", "inner"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_fuzzy_matches(
    accounts: DataFrame, min_probability: float = 0.5, tile: int = ACCOUNTS_PER_TILE
) -> DataFrame:
    """Return pairs of likely duplicate accounts that share no email or phone.

    A candidate pair needs a similar name and one other similar field; `evidence` lists the blocking rules that
    found it. Scoring follows Fellegi and Sunter (1969): rare names carry more weight than common ones, and each
    additional field adjusts the odds. Accounts that agree on every field are deduplicated to the lowest id.
    """
    profiles = materialize(build_account_profiles(accounts))
    keys_df = profiles.select("customer_id", inline(_blocking_keys()))
    candidates = _generate_candidate_pairs(keys_df, tile).groupBy(
        "customer_id", "matched_customer_id"
    )
    rules = sort_array(collect_set("rule"))
    evidence = when(size(rules) > 1, array_remove(rules, LOOSEST_RULE)).otherwise(rules)
    candidates = candidates.agg(evidence.alias("evidence"))
    return score_pairs(candidates, profiles).filter(
        col("probability") >= min_probability
    )


def build_account_profiles(accounts: DataFrame) -> DataFrame:
    """Normalize and deduplicate accounts, keeping the lowest id, and add name frequency statistics.

    `namesakes` is the expected number of other people with the same name if first and last names were
    independent. `local_namesakes` is the observed number of profiles with that name in the same postal code.
    """
    normalized_df = accounts.select(
        "customer_id",
        *(
            fold_letters(name_col).alias(name_col)
            for name_col in ("first_name", "last_name")
        ),
        fold_letters("address_line1").alias("street"),
        coalesce(fold_letters("postal_code"), lit("")).alias("postal_code"),
        normalize_email().alias("email"),
        normalize_phone().alias("phone"),
    )
    profiles = materialize(
        normalized_df.groupBy(*normalized_df.columns[1:]).agg(
            F.min("customer_id").alias("customer_id")
        )
    )
    n_profiles = profiles.count()
    enriched_df = profiles
    for name_col in ("first_name", "last_name"):
        name_counts = profiles.groupBy(name_col).agg(
            greatest(count("*") - 1, lit(1)).alias(f"same_{name_col}")
        )
        enriched_df = lookup(enriched_df, name_counts, name_col).fillna(
            n_profiles, f"same_{name_col}"
        )
    join_keys = ["first_name", "last_name", "postal_code"]
    return lookup(
        enriched_df,
        profiles.groupBy(*join_keys).agg(count("*").alias("local_namesakes")),
        join_keys,
    ).withColumns(
        {
            "name": concat("first_name", "last_name"),
            "address": concat("street", "postal_code"),
            "mailbox": nullif(regexp_replace("email", r"[+@].*|\.", ""), lit("")),
            "namesakes": try_divide(col("same_first_name"), lit(n_profiles))
            * col("same_last_name"),
        }
    )


def score_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add field similarities and a match `probability` to id pairs, excluding pairs that share an email or phone."""
    matched_profiles = profiles.toDF(*(f"matched_{name}" for name in profiles.columns))
    joined_df = lookup(
        lookup(pairs, profiles, "customer_id", "inner"),
        matched_profiles,
        "matched_customer_id",
        "inner",
    )
    shares_contact = (col("email") == col("matched_email")) | (
        col("phone") == col("matched_phone")
    )
    similarities = {
        f"{field}_similarity": edit_similarity(field, f"matched_{field}")
        for field in ("name", *FIELD_COMPARISONS)
    }
    scored_df = joined_df.filter(~shares_contact.eqNullSafe(True)).withColumns(
        similarities
    )
    return scored_df.select(
        *pairs.columns, *similarities, _match_probability().alias("probability")
    )


def _match_probability() -> Column:
    odds = TWIN_ODDS / greatest("namesakes", "matched_namesakes")
    odds *= when(col("name_similarity") < 1, MISSPELLING_ODDS).otherwise(1)
    odds *= when(
        isnull("first_name") | isnull("matched_first_name"), SURNAME_ONLY_ODDS
    ).otherwise(1)
    for field, comparison in FIELD_COMPARISONS.items():
        is_similar = col(f"{field}_similarity") >= comparison.min_similarity
        odds *= (
            when(is_similar, comparison.if_alike)
            .when(~is_similar, comparison.if_unlike)
            .otherwise(1)
        )
    return 1 - 1 / (1 + odds)


def _blocking_keys() -> Column:
    """Build blocking keys by hashing each rule's exact-match fields with each variant of its fuzzy field.

    Strings one insertion, deletion, substitution or transposition apart share a one-deletion variant. Two
    accounts are compared if they share a key and at least one of them has `seeks` set for that key.
    """
    name = col("name")
    address = col("address")
    mailbox = col("mailbox")
    # Mailboxes for a common name differ only by their digits, so ignore digits only for rare names.
    mailbox_letters = nullif(regexp_replace(mailbox, r"\P{L}", ""), lit(""))
    is_rare = col("namesakes") < TWIN_ODDS * FIELD_COMPARISONS["mailbox"].if_alike
    name_postal_key = when(
        col("local_namesakes") > 1, concat_ws(" ", name, "postal_code")
    )
    street_keys = segment_keys(
        col("street"), FIELD_COMPARISONS["address"].min_similarity
    )
    name_parts = array_compact(
        array(concat("first_name", lit(" ")), concat(lit(" "), "last_name"))
    )
    rules = [
        ("SAME_ADDRESS_LIKE_NAME", address, one_deletion_variants(name), True),
        ("SAME_ADDRESS_PART_OF_NAME", address, name_parts, name.isNull()),
        (
            "SAME_MAILBOX_LIKE_NAME",
            concat(mailbox, lit("@")),
            one_deletion_variants(name),
            True,
        ),
        (
            "SAME_MAILBOX_LIKE_NAME",
            mailbox_letters,
            array(name),
            is_rare & name.isNotNull(),
        ),
        ("SAME_NAME_LIKE_ADDRESS", name, one_deletion_variants(address), True),
        ("SAME_NAME_LIKE_ADDRESS", name_postal_key, street_keys, True),
        ("SAME_NAME_LIKE_PHONE", name, one_deletion_variants(col("phone")), True),
        *(
            (LOOSEST_RULE, address_part, one_deletion_variants(name), True)
            for address_part in _address_blocking_parts()
        ),
    ]

    def build_rule_keys(
        rule: str, exact_value: Column, variants: Column, is_probe: Column | bool
    ) -> Column:
        def build_key(variant: Column) -> Column:
            key_hash = xxhash64(exact_value, variant)
            return struct(
                lit(rule).alias("rule"),
                key_hash.alias("key"),
                lit(is_probe).alias("seeks"),
            )

        return coalesce(
            when(exact_value.isNotNull(), transform(variants, build_key)), array()
        )

    return concat(*(build_rule_keys(*rule) for rule in rules))


def _address_blocking_parts() -> list[Column]:
    """Return partial address keys, one of which still matches after any street misspelling or one postal code typo."""
    street = col("street")
    postal_code = nullif(col("postal_code"), lit(""))
    street_digits = nullif(regexp_replace(street, r"\P{N}", ""), lit(""))
    return [
        concat(street_digits, lit(" in "), postal_code),
        concat(street, lit(" from "), left(postal_code, lit(2))),
        concat(street, lit(" to "), right(postal_code, lit(2))),
    ]


def _generate_candidate_pairs(keys_df: DataFrame, tile: int) -> DataFrame:
    """Generate candidate pairs by blocking key, higher id first. Large keys are salted into tiles to limit join skew."""
    join_keys = ["rule", "key"]
    customer_id = col("customer_id")
    key_stats = keys_df.groupBy(*join_keys).agg(
        count("*").alias("accounts"), bool_or("seeks").alias("is_sought")
    )
    shared_keys_df = materialize(
        lookup(
            keys_df,
            key_stats.filter((col("accounts") > 1) & col("is_sought")),
            join_keys,
            "inner",
        )
    )
    n_salts = ceil(col("accounts") / tile)
    salt = pmod(xxhash64(customer_id), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    probe_df = shared_keys_df.filter("seeks")
    left_df = probe_df.select(
        *join_keys, customer_id.alias("one"), salt.alias("row"), all_salts.alias("col")
    )
    right_df = shared_keys_df.select(
        *join_keys,
        customer_id.alias("other"),
        "seeks",
        all_salts.alias("row"),
        salt.alias("col"),
    )
    pairs = left_df.join(right_df, [*join_keys, "row", "col"]).filter(
        (col("one") > col("other")) | ~col("seeks")
    )
    id_cols = greatest("one", "other").alias("customer_id"), least(
        "one", "other"
    ).alias("matched_customer_id")
    return pairs.select("rule", *id_cols)


def _link_to_min_id(keys_df: DataFrame) -> DataFrame:
    """Link each account to the lowest customer id with the same `rule` and `key`. Null keys are ignored."""
    join_keys = ["rule", "key"]
    shared_keys_df = materialize(
        lookup(keys_df, find_duplicate_keys(keys_df, join_keys), join_keys, "left_semi")
    )
    min_ids = shared_keys_df.groupBy(*join_keys).agg(
        F.min("customer_id").alias("matched_customer_id")
    )
    return lookup(
        shared_keys_df,
        min_ids,
        join_keys,
        "inner",
        where=col("customer_id") != col("matched_customer_id"),
    )
