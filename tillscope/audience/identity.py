"""Identity resolution: link accounts that appear in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from tillscope.domain import CONTROL, TREATMENT
from tillscope.experiments.outcomes import in_arm
from tillscope.functions.labels import all_not_null, is_true
from tillscope.operators.components import connected_components
from tillscope.operators.joins import lookup_join, union_all
from tillscope.sources.folders import materialize


def build_shared_session_edges(
    users: DataFrame, sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Build edges (`a`, `b`) from the lowest user id in each shared session to each of its users.

    Ids missing from `users` or `sessions` are ignored. This star topology yields the same
    connected components as all pairs would, with only one edge per user in a session.
    """
    key_columns = ["session_id", "user_id"]
    session_users = (
        union_all([events.select(*key_columns), sessions.select(*key_columns)])
        .filter(all_not_null(*key_columns))
        .distinct()
        .join(users, "user_id", "left_semi")
    )
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("a"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
        .join(sessions, "session_id", "left_semi")
    )
    shared_session_users = lookup_join(
        session_users, shared_sessions, ["session_id"], "inner"
    )
    return shared_session_users.select("a", col("user_id").alias("b"))


def find_linked_accounts(
    users: DataFrame, sessions: DataFrame, events: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return each user's linked-account group.

    `mixed_arms` flags groups whose accounts were assigned to both arms of the same experiment.
    """
    user_components = materialize(
        connected_components(build_shared_session_edges(users, sessions, events))
    ).withColumnRenamed("node", "user_id")
    has_both_arms = bool_or(in_arm(CONTROL)) & bool_or(in_arm(TREATMENT))
    arm_exposure = (
        user_components.join(assignments, "user_id")
        .groupBy("component", "experiment_name")
        .agg(has_both_arms.alias("mixed_arms"))
        .groupBy("component")
        .agg(bool_or("mixed_arms").alias("mixed_arms"))
    )
    groups = (
        user_components.groupBy("component")
        .agg(F.min("user_id").alias("group_id"), count("*").alias("group_size"))
        .join(arm_exposure, "component", "left")
    )
    return users.join(
        lookup_join(user_components, groups, ["component"]), "user_id", "left"
    ).select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        is_true("mixed_arms").alias("mixed_arms"),
    )
