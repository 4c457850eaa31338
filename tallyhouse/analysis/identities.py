"""Deterministic identity resolution for customer accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import fold, normalise_name, strip
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.similarity import pairs_within_one_edit
from tallyhouse.retail import policy
from tallyhouse.retail.cleaning import (
    customer_ids,
    nullify_missing,
    recency_key,
    standardise_customers,
    deduplicate_customers,
)
from tallyhouse.storage.scratch import materialise

# Emails used by more accounts than this are treated as placeholders, not identifiers.
MAX_ACCOUNTS_PER_EMAIL = 20


def find_similar_names(raw_customers: DataFrame) -> DataFrame:
    """Return same-province account pairs whose normalised names have edit ``distance`` 0 or 1."""
    accounts = normalise_accounts(raw_customers)
    pairs = pairs_within_one_edit(accounts, "customer_id", "name", by="province")
    return pairs.toDF("customer_a", "customer_b", "distance")


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Assign each account a ``person_id`` by linking accounts that share an email address.

    Links are transitive and use emails from all deliveries. ``person_id`` is the smallest
    customer id in the connected component.
    """
    account_emails = materialise(
        nullify_missing(raw_customers, ["customer_id"])
        .select("customer_id", address(col("email")).alias("address"))
        .dropna()
        .distinct()
    )
    shared_emails = group_accounts(account_emails, "address")
    shared_emails = shared_emails.filter(col("size").between(2, MAX_ACCOUNTS_PER_EMAIL))
    edges = lookup(account_emails, shared_emails, "address", "inner")
    components = connected_components(edges, "customer_id", "leader").toDF(
        "customer_id", "person_id"
    )

    accounts = customer_ids(raw_customers).join(components, "customer_id", "left")
    accounts = accounts.withColumn("person_id", coalesce("person_id", "customer_id"))
    extra_account_counts = components.groupBy("person_id").count()
    return lookup(accounts, extra_account_counts, "person_id").select(
        "customer_id", "person_id", (zeroifnull("count") + 1).alias("account_count")
    )


def build_golden_records(raw_customers: DataFrame) -> DataFrame:
    """Build one golden record for each person found by :func:`resolve_identities`.

    Name, province and email each take the latest non-missing, non-default value across the
    person's accounts, or null if there is none.
    """
    identities = resolve_identities(raw_customers)
    records = lookup(
        standardise_customers(raw_customers), identities, "customer_id", "inner"
    )
    validity_rules = {
        "name": strip(col("name")) != "",
        "province": col("province") != policy.UNKNOWN,
        "email": address(col("email")).isNotNull(),
    }
    latest_values = (
        max_by(name, when(is_valid, recency_key())).alias(name)
        for name, is_valid in validity_rules.items()
    )
    return records.groupBy("person_id", "account_count").agg(*latest_values)


def normalise_accounts(raw_customers: DataFrame) -> DataFrame:
    """Return cleaned, deduplicated accounts with normalised names; empty names become null."""
    customers = deduplicate_customers(raw_customers).dropna(subset=["customer_id"])
    normalised = customers.withColumn("name", normalise_name(col("name")))
    return normalised.withColumn("name", nullif("name", lit("")))


def address(email: Column) -> Column:
    """Normalise an email for matching; return null if it has no ``@`` or is the default value."""
    return nullif(when(email.contains("@"), fold(email)), lit(policy.UNKNOWN_EMAIL))


def group_accounts(accounts: DataFrame, field: str) -> DataFrame:
    """Return the smallest customer id (``leader``) and account count per non-null ``field``."""
    return (
        accounts.dropna(subset=[field])
        .groupBy(field)
        .agg(F.min("customer_id").alias("leader"), count("*").alias("size"))
    )
