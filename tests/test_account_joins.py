"""Verify that user-account joins stay partitioned and never broadcast, however small the account files are."""

import pytest
from ebbtide.operators.features import filter_labelled_users
from ebbtide.plans import scoring, tables
from tests.plan_metrics import count_shuffled_rows
from tests.support import assert_same_rows, get_executed_plan


def test_features_do_not_broadcast_accounts(spark, messy_dir):
    assert "Broadcast" not in get_executed_plan(
        tables.features(spark, messy_dir, tables.HISTORY_END)
    )


def test_risk_tier_migration_does_not_broadcast_or_shuffle_wide_rows(spark, messy_dir):
    migration_df = scoring.risk_tier_migration(spark, messy_dir)
    assert "Broadcast" not in get_executed_plan(migration_df)
    assert count_shuffled_rows(migration_df, min_columns=30) == 0


def test_filter_labelled_users_does_not_broadcast_accounts(spark, messy_dir):
    accounts_df = tables.table(spark, messy_dir, "user_accounts")
    labelled_df = filter_labelled_users(accounts_df.select("user_id"), accounts_df)
    assert "Broadcast" not in get_executed_plan(labelled_df)
    assert_same_rows(
        labelled_df, accounts_df.filter("churned IS NOT NULL").select("user_id")
    )


def test_risk_by_account_group_does_not_broadcast_tiers_or_countries(spark, messy_dir):
    assert "Broadcast" not in get_executed_plan(
        scoring.risk_by_account_group(spark, messy_dir)
    )
