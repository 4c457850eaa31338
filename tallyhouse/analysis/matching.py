"""Unsupervised probabilistic record linkage for customer accounts.

Accounts are blocked on each combination of name, email and province they can agree on, using all
of their historical emails. Each account is compared with the representative (smallest id) of each
of its blocks. Blocks whose names are one edit apart are compared through their representatives.
Two accounts that share a name or mailbox (email local part) are therefore compared either directly
or with a representative that agrees on all their shared fields. An unrelated account with a
smaller id cannot mask a match, and the number of candidate pairs grows only linearly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    nullif,
    pmod,
    regexp_replace,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.analysis.identities import (
    MAX_ACCOUNTS_PER_EMAIL,
    address,
    normalise_accounts,
)
from tallyhouse.functions.text import edit_distance
from tallyhouse.models.linkage import fit_match_model
from tallyhouse.operators.dedupe import find_duplicate_keys
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import filter_matched, lookup
from tallyhouse.operators.similarity import find_one_edit_pairs
from tallyhouse.retail import policy
from tallyhouse.retail.cleaning import nullify_missing
from tallyhouse.storage.scratch import materialise

# Agreement levels for each compared field, from strongest to weakest.
AGREEMENT_LEVELS = {
    "name": ("same", "one_edit", "similar", "different"),
    "email": ("same", "same_mailbox", "different"),
    "province": ("same", "different"),
}
_PAIR_KEYS = ["key_a", "key_b"]
_MAX_SIMILAR_NAME_EDITS = 3
_NICKNAME_PATTERN = r' ?(?:"[^"]*+"|\([^()]*+\))'
_SURNAME_FIRST_PATTERN = r"^([^,]++), ?([^,]++)\z"


def score_candidate_pairs(raw_customers: DataFrame) -> DataFrame:
    """Return candidate account pairs with per-field agreement levels and a match probability.

    ``match_weight`` is the evidence in bits. If either account lacks a field, its agreement is
    null and adds no weight. Shared emails are down-weighted by frequency, and an account with
    only placeholder emails is never scored as an email mismatch.
    """
    account_emails = materialise(_extract_account_emails(raw_customers))
    accounts = materialise(_build_match_profiles(raw_customers, account_emails))
    account_count = accounts.count()
    candidates = materialise(
        _build_blocked_pairs(accounts, account_emails).unionByName(
            _sample_random_pairs(accounts, account_count)
        )
    )
    comparisons = materialise(
        _add_agreement_levels(
            candidates.select(*_PAIR_KEYS).distinct(), accounts, account_emails
        )
    )

    # Avoid double counting: each kind of pair counts only under the rule for its rarest agreement.
    training_pairs = lookup(
        candidates.dropna(subset=["found_by"]), comparisons, _PAIR_KEYS
    ).withColumn(
        "email", when(zeroifnull("sharers") <= MAX_ACCOUNTS_PER_EMAIL, col("email"))
    )
    assigned_rule = (
        when(col("email") != "different", col("email"))
        .when(col("name").isin("same", "one_edit"), "name")
        .otherwise("chance")
    )
    model = fit_match_model(
        training_pairs.filter(col("found_by") == assigned_rule),
        AGREEMENT_LEVELS,
        "pairs",
    )
    # If n of N accounts share an email, an unrelated account has it with probability n / N.
    weight = model.weight(at_most={"email": log2(account_count / col("sharers"))})
    blocked_pairs = candidates.filter(~col("found_by").eqNullSafe("chance"))
    return filter_matched(comparisons, blocked_pairs, _PAIR_KEYS).select(
        col("key_a").alias("customer_a"),
        col("key_b").alias("customer_b"),
        *(col(field).alias(f"{field}_agreement") for field in AGREEMENT_LEVELS),
        F.round(weight, 4).alias("match_weight"),
        F.round(model.probability(weight), 6).alias("match_probability"),
    )


def _extract_account_emails(raw_customers: DataFrame) -> DataFrame:
    """Return each account's emails and local parts, with the agreement ``level`` of a match."""
    email = address(col("email"))
    email_variants = {"same": email, "same_mailbox": substring_index(email, "@", 1)}
    account_emails = (
        nullify_missing(raw_customers, ["customer_id"])
        .withColumns(email_variants)
        .unpivot("customer_id", list(email_variants), "level", "email")
        .dropna()
        .distinct()
    )
    email_frequencies = account_emails.groupBy("email").agg(count("*").alias("sharers"))
    return lookup(account_emails, email_frequencies, "email", "inner")


def _build_match_profiles(
    raw_customers: DataFrame, account_emails: DataFrame
) -> DataFrame:
    """Build each account's comparison fields, removing nicknames and putting the surname last."""
    cleaned_name = trim(regexp_replace("name", _NICKNAME_PATTERN, ""))
    email_stats = account_emails.groupBy("customer_id").agg(
        count("*").alias("email_count"),
        (F.min("sharers") <= MAX_ACCOUNTS_PER_EMAIL).alias("has_own_email"),
    )
    return (
        normalise_accounts(raw_customers)
        .select(
            "customer_id",
            nullif(
                regexp_replace(cleaned_name, _SURNAME_FIRST_PATTERN, "$2 $1"), lit("")
            ).alias("name"),
            nullif("province", lit(policy.UNKNOWN)).alias("province"),
        )
        .join(email_stats, "customer_id", "left")
    )


def _build_blocked_pairs(accounts: DataFrame, account_emails: DataFrame) -> DataFrame:
    """Generate candidate pairs by blocking, each weighted by the account ``pairs`` it represents.

    ``found_by`` is set only for single-field blocks.
    """
    members = union_all(
        [accounts, lookup(account_emails, accounts, "customer_id", "inner")]
    )
    for field in ("name", "province"):
        value_and_null = array_distinct(array(field, lit(None)))
        members = members.withColumn(field, explode(value_and_null))
    has_name = col("name").isNotNull()
    level = col("level")
    single_field_rule = when(~has_name, level).when(level.isNull(), "name")
    members = members.filter(has_name | level.isNotNull()).select(
        "customer_id",
        "name",
        xxhash64(array("email", "province").cast("string")).alias("context"),
        when(col("province").isNull(), single_field_rule).alias("found_by"),
    )
    blocking_keys = ["name", "context", "found_by"]
    blocks = materialise(
        members.groupBy(*blocking_keys).agg(
            F.min("customer_id").alias("first"), count("*").alias("size")
        )
    )
    matched_members = lookup(
        members, blocks.filter(col("size") > 1), blocking_keys, "inner", null_safe=True
    )
    pairs = matched_members.select("first", "customer_id", "found_by", col("size") / 2)
    a, b = col("a"), col("b")
    return (
        pairs.union(_build_fuzzy_name_pairs(blocks.filter(has_name)))
        .toDF("a", "b", "found_by", "pairs")
        .filter(a != b)
        .select(
            least(a, b).alias("key_a"),
            greatest(a, b).alias("key_b"),
            "found_by",
            "pairs",
        )
    )


def _build_fuzzy_name_pairs(blocks: DataFrame) -> DataFrame:
    """Pair the representatives of blocks whose keys differ only by one edit in the name."""
    candidate_blocks = filter_matched(
        blocks, find_duplicate_keys(blocks, "context"), "context"
    )
    block_key = struct("first", "context", "found_by", "size").alias("block")
    block_pairs = find_one_edit_pairs(
        materialise(candidate_blocks.select(block_key, "name", "context")),
        "block",
        "name",
        by="context",
    )
    pair_count = col("key_a.size").cast("double") * col("key_b.size")
    return block_pairs.select(
        "key_a.first", "key_b.first", "key_a.found_by", pair_count
    )


def _sample_random_pairs(accounts: DataFrame, account_count: int) -> DataFrame:
    """Sample pairs by hash bucket to estimate how often unrelated accounts agree.

    The sample is weighted to represent all possible pairs.
    """
    buckets = accounts.groupBy(
        pmod(xxhash64("customer_id"), lit(max(account_count // 2, 1)))
    )
    pairs = buckets.agg(
        F.min("customer_id").alias("key_a"), F.max("customer_id").alias("key_b")
    )
    pairs = pairs.filter(col("key_a") != col("key_b")).select("key_a", "key_b")
    sample_weight = try_divide(
        lit(account_count * (account_count - 1) / 2), pairs.agg(count("*")).scalar()
    )
    return pairs.withColumns({"found_by": lit("chance"), "pairs": sample_weight})


def _add_agreement_levels(
    pairs: DataFrame, accounts: DataFrame, account_emails: DataFrame
) -> DataFrame:
    """Add per-field agreement levels and the rarest shared email's account count (``sharers``)."""
    joined = pairs
    profiles = accounts.select("customer_id", struct(*accounts.columns[1:]))
    for side in "ab":
        joined = lookup(
            joined, profiles.toDF(f"key_{side}", side), f"key_{side}", "inner"
        )
    a = col("a")
    b = col("b")
    distance = col("edits")
    comparisons = materialise(
        joined.withColumn(
            "edits", edit_distance(a["name"], b["name"], _MAX_SIMILAR_NAME_EDITS)
        )
    )
    mismatch_level = when(a["has_own_email"] & b["has_own_email"], "different")
    return comparisons.join(
        _find_rarest_shared_email(comparisons, account_emails), _PAIR_KEYS, "left"
    ).select(
        *_PAIR_KEYS,
        _agreement_level(
            "name", a["name"] == b["name"], distance == 1, distance.isNotNull()
        ),
        coalesce("shared.level", mismatch_level).alias("email"),
        _agreement_level("province", a["province"] == b["province"]),
        "shared.sharers",
    )


def _find_rarest_shared_email(pairs: DataFrame, account_emails: DataFrame) -> DataFrame:
    """Return the account count and agreement level of each pair's rarest shared email.

    To limit join fan-out, only the account with fewer emails is expanded, and its emails are
    looked up for the other account.
    """
    a_has_fewer = col("a.email_count") <= col("b.email_count")
    ordered_keys = when(a_has_fewer, array(*_PAIR_KEYS)).otherwise(
        array(*reversed(_PAIR_KEYS))
    )
    probe_pairs = pairs.filter(a_has_fewer.isNotNull()).select(
        *_PAIR_KEYS,
        ordered_keys[0].alias("customer_id"),
        ordered_keys[1].alias("other"),
    )
    other_emails = account_emails.select(col("customer_id").alias("other"), "email")
    return (
        filter_matched(
            lookup(probe_pairs, account_emails, "customer_id", "inner"),
            other_emails,
            ["other", "email"],
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.min(struct("sharers", "level")).alias("shared"))
    )


def _agreement_level(
    field: str, is_exact_match: Column, *fuzzy_conditions: Column
) -> Column:
    """Return the first agreement level that applies, else the weakest, or null if unknown."""
    *match_levels, mismatch_level = AGREEMENT_LEVELS[field]
    cases = (
        when(condition, level)
        for condition, level in zip((is_exact_match, *fuzzy_conditions), match_levels)
    )
    return coalesce(*cases, when(~is_exact_match, mismatch_level)).alias(field)
