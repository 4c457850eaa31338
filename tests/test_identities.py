"""Test customer identity resolution. All names and email addresses are synthetic."""

import itertools
import random
import string
import unicodedata
from collections import Counter, defaultdict

import pytest

from tallyhouse.plans import identities
from tests.support.brute_force import find_connected_components
from tests.support.compare import assert_same_rows, collect_sorted_rows, select
from tests.support.tables import customer


@pytest.mark.parametrize("dataset", ["large", "awkward", "empty"])
def test_identities_are_connected_components_of_shared_emails(spark, datasets, dataset):
    customer_rows = select(datasets[dataset], "typed_customers", "customer_id", "email")
    account_emails = [row for row in customer_rows if row[0]]
    accounts_by_email = defaultdict(set)
    for customer_id, email in account_emails:
        if "@" in email and email.lower() != "unknown@example.com":
            accounts_by_email[email.lower()].add(customer_id)
    singletons = [[customer_id] for customer_id, _ in account_emails]
    roots = find_connected_components(
        singletons + [ids for ids in accounts_by_email.values() if len(ids) <= 20]
    )
    sizes = Counter(roots.values())
    result = identities.resolve_customer_identities(spark, datasets[dataset])
    assert_same_rows(
        result, [(account, root, sizes[root]) for account, root in roots.items()]
    )


def test_email_shared_by_more_than_twenty_accounts_is_ignored(spark, tables):
    at_limit = [customer(f"A{i:02}", email="family@mail.example") for i in range(20)]
    over_limit = [customer(f"B{i:02}", email="none@mail.example") for i in range(21)]
    result = identities.resolve_customer_identities(
        spark, tables(raw_customers=at_limit * 2 + over_limit)
    )
    assert Counter(collect_sorted_rows(result, "account_count")) == {
        (20,): 20,
        (1,): 21,
    }


def test_match_scores_distinguish_duplicates_from_name_collisions(spark, tables):
    rng = random.Random(0)
    provinces = ["bkk", "rayong", "chonburi", "chanthaburi"]

    def make_random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=9))

    def make_random_customer(customer_id: str) -> dict:
        overrides = {
            "name": make_random_word(),
            "email": f"{make_random_word()}@mail.example",
        }
        return customer(customer_id, province=rng.choice(provinces), **overrides)

    originals = [make_random_customer(f"A{i}") for i in range(2000)]
    duplicates = [
        original
        | {"customer_id": f"T{i}", "name": original["name"] + rng.choice(["", "x"])}
        for i, original in enumerate(originals[:100])
    ]
    name_collisions = [
        make_random_customer(f"N{i}") | {"name": originals[-i]["name"]}
        for i in range(1, 300)
    ]
    data_dir = tables(raw_customers=originals + duplicates + name_collisions)

    scores = defaultdict(list)
    for row in identities.score_customer_matches(spark, data_dir).collect():
        scores[row.customer_b[0]].append(row.match_probability)
    assert (len(scores["T"]), len(scores["N"])) == (
        len(duplicates),
        len(name_collisions),
    )
    assert min(scores["T"]) > 0.9 and max(scores["N"]) < 0.5


def test_matching_handles_reordered_names_nicknames_and_additional_emails(
    spark, tables
):
    accounts = [
        customer("A", name="Mali Test", email="mali@one.example"),
        customer("B", name="Test, Mali (2)", email="mali@two.example"),
        customer("C", name='Mali "Li" Test', email=None, province="Phuket"),
        customer("D", name="Someone Else", email="else@one.example", province="rayong"),
        customer("D", email=" MALI@one.example"),
    ]
    scores = identities.score_customer_matches(spark, tables(raw_customers=accounts))
    assert [row[:5] for row in collect_sorted_rows(scores)] == [
        ("A", "B", "same", "same_mailbox", "same"),
        ("A", "C", "same", None, None),
        ("A", "D", "different", "same", "different"),
    ]


def test_matching_handles_name_collisions_and_additional_emails(spark, tables):
    accounts = [
        customer("A", name="Mali Test", email="other@one.example", province="rayong"),
        customer("B", name="Mali Test", email="mali@one.example"),
        customer("C", name="Mali Test", email="mali@two.example"),
        *(
            customer("D", name="Dao", email=f"{mailbox}@x.example")
            for mailbox in ("one", "shared", "two")
        ),
        customer("E", name="Someone Else", email="shared@x.example"),
    ]
    scores = identities.score_customer_matches(spark, tables(raw_customers=accounts))
    assert [row[:5] for row in collect_sorted_rows(scores)] == [
        ("A", "B", "same", "different", "different"),
        ("A", "C", "same", "different", "different"),
        ("B", "C", "same", "same_mailbox", "same"),
        ("D", "E", "different", "same", "same"),
    ]


def test_duplicates_are_found_despite_name_collisions_and_placeholder_email(
    spark, tables
):
    rng = random.Random(1)
    names = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(100)]

    def make_account(customer_id: str, name_index: int, email: str) -> dict:
        province = rng.choice(["bkk", "rayong", "chonburi", "chanthaburi"])
        return customer(
            customer_id, name=names[name_index % 100], email=email, province=province
        )

    name_collisions = [
        make_account(f"A{i}", i, f"a{i}@mail.example") for i in range(2000)
    ]
    placeholder_accounts = [
        make_account(f"B{i}", i, "none@mail.example") for i in range(400)
    ]
    originals = [make_account(f"P{i}", i, f"p{i}@mail.example") for i in range(100)]
    duplicates = [
        original | {"customer_id": f"T{i}"} for i, original in enumerate(originals)
    ]
    typos = [
        make_account(f"Z{i}", 0, "none@mail.example") | {"name": f"rare{i}"}
        for i in (1, 2)
    ]
    data_dir = tables(
        raw_customers=name_collisions
        + placeholder_accounts
        + originals
        + duplicates
        + typos
    )

    scores = {
        row[:2]: row
        for row in identities.score_customer_matches(spark, data_dir).collect()
    }
    duplicate_scores = [
        scores.pop((f"P{i}", f"T{i}")).match_probability for i in range(100)
    ]
    assert scores.pop(("Z1", "Z2"))[2:4] == ("one_edit", "same")
    assert (
        min(duplicate_scores) > 0.8
        and max(row.match_probability for row in scores.values()) < 0.5
    )


def test_candidate_pair_count_is_linear_for_very_common_name(spark, tables):
    accounts = [customer(f"C{i}", name="Walk-in", email=None) for i in range(300)]
    pairs = collect_sorted_rows(
        identities.score_customer_matches(spark, tables(raw_customers=accounts))
    )
    assert len({account for pair in pairs for account in pair[:2]}) == 300 > len(pairs)


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_scored_pairs_are_unique_with_valid_probabilities(spark, datasets, dataset):
    scores = identities.score_customer_matches(spark, datasets[dataset]).collect()
    assert len({row[:2] for row in scores}) == len(scores)
    assert all(row.customer_a < row.customer_b for row in scores)
    assert all(0 <= row.match_probability <= 1 for row in scores)


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_golden_records_keep_latest_valid_values_per_identity(spark, datasets, dataset):
    data_dir = datasets[dataset]
    accounts = collect_sorted_rows(
        identities.resolve_customer_identities(spark, data_dir)
    )
    identity_by_account = {
        account: (identity, count) for account, identity, count in accounts
    }
    golden_records = {
        identity: [None, None, None] for identity in identity_by_account.values()
    }
    columns = ("batch_date", "-seq", "customer_id", "name", "province", "email")
    for _, _, account, name, province, email in select(
        data_dir, "typed_customers", *columns
    ):
        if account is not None:
            record = golden_records[identity_by_account[account]]
            if name and name.strip():
                record[0] = name
            if province != "Unknown":
                record[1] = province
            if "@" in email and email.lower() != "unknown@example.com":
                record[2] = email
    expected = [(*identity, *record) for identity, record in golden_records.items()]
    assert_same_rows(identities.merge_customer_records(spark, data_dir), expected)
