import random
from collections import defaultdict
from fractions import Fraction

import pytest

from halfstar.models.rules import mine_association_rules
from tests.support import collect_sorted_rows, table


def brute_force_rules(ratings, min_users, min_support):
    users_by_item = defaultdict(set)
    for user, item, rating, _ in ratings:
        if rating >= 4:
            users_by_item[item].add(user)
    all_users = set().union(*users_by_item.values())
    users_by_itemset, min_count = {(): all_users}, max(
        min_users, min_support * len(all_users)
    )
    for item in sorted(users_by_item):
        candidates = {
            (*itemset, item): users & users_by_item[item]
            for itemset, users in users_by_itemset.items()
        }
        users_by_itemset |= {
            itemset: users
            for itemset, users in candidates.items()
            if len(users) >= min_count
        }
    for itemset, users in users_by_itemset.items():
        for item in itemset if len(itemset) > 1 else ():
            antecedent = tuple(other for other in itemset if other != item)
            if (confidence := len(users) / len(users_by_itemset[antecedent])) >= 0.5:
                lift = pytest.approx(
                    confidence * len(all_users) / len(users_by_item[item])
                )
                yield list(antecedent), item, len(users_by_itemset[antecedent]), len(
                    users
                ), confidence, lift


def test_handles_basket_with_over_a_thousand_frequent_items(spark):
    rows = [(user, item, 5.0, 0) for item in range(1, 1500) for user in (0, item)] + [
        (1, 2, 4.0, 0)
    ]
    rules_df = mine_association_rules(table(spark, "ratings", rows), min_users=2)
    assert collect_sorted_rows(
        rules_df, "liked_items", "item_id", "n_liked", "n_both"
    ) == [([1], 2, 2, 2), ([2], 1, 3, 2)]


def test_matches_brute_force_with_long_antecedents_and_large_basket(spark):
    rng = random.Random(1)
    rows = [
        (user, item, rng.choice([3.5, 4.0, 5.0]), 0)
        for user in range(70)
        for item in (-1, 2, 9, 10, 11, 11)
    ]
    rows += [(0, item, 4.0, 0) for item in range(3000)]
    expected = sorted(brute_force_rules(rows, 2, Fraction(1, 7)))
    assert (
        collect_sorted_rows(
            mine_association_rules(table(spark, "ratings", rows), 2, Fraction(1, 7))
        )
        == expected
    )
    assert max(len(antecedent) for antecedent, *_ in expected) >= 4
