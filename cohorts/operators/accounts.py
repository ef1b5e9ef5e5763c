"""Transformations for the app's accounts, logins and user lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import create_local_df
from cohorts.functions.joins import join_group_aggregate, lookup_join
from cohorts.functions.ranking import collect_smallest_values, top_n_overall
from cohorts.functions.text import default_if_empty, slug, strip
from cohorts.operators.behavior import with_behavior_group
from cohorts.operators.log import get_recent_listens

ACCOUNTS_PER_GROUP = 5
DIRECTORY_LIMIT = 1500

# Account id and label formats used by the app.
GROUP_ID, GROUP_LABEL = "group::%s::%d", "%s #%d (%s)"
CUSTOM_ID = "custom::%s"
CUSTOM_LABEL = "Custom Account (%s)"
DEFAULT_NAME = "me"
DEFAULT_LABEL = "My Custom Account"
CUSTOM_GROUP = "Custom"


def with_user_id(accounts: DataFrame) -> DataFrame:
    """Add each account's source user as ``userid``, or null if it has none."""
    return accounts.withColumn("userid", F.nullif("source_userid", F.lit("")))


def build_representative_accounts(
    behavior: DataFrame, per_group: int = ACCOUNTS_PER_GROUP
) -> DataFrame:
    """Build accounts for each behaviour group's lowest user ids, cycling if too few, plus one custom account."""
    slots = (
        collect_smallest_values(
            behavior, ["behavior_group"], "userid", per_group, "users"
        )
        .selectExpr("*", f"explode(sequence(1, {per_group})) AS slot")
        .selectExpr(
            "behavior_group", "slot", "users[(slot - 1) % size(users)] AS source_userid"
        )
    )
    group_accounts = slots.select(
        F.format_string(GROUP_ID, slug("behavior_group"), "slot").alias("account_id"),
        F.format_string(GROUP_LABEL, "behavior_group", "slot", "source_userid").alias(
            "label"
        ),
        "source_userid",
        "behavior_group",
        F.lit(False).alias("is_custom"),
    )
    custom_account = (CUSTOM_ID % DEFAULT_NAME, DEFAULT_LABEL, "", CUSTOM_GROUP, True)
    schema = "account_id string, label string, source_userid string, behavior_group string, is_custom boolean"
    return group_accounts.unionByName(
        create_local_df(behavior.sparkSession, [custom_account], schema)
    )


def resolve_custom_logins(requests: DataFrame) -> DataFrame:
    """Resolve each login request to a custom account and add that account's total ``logins``."""
    name = slug(default_if_empty(F.col("typed"), DEFAULT_NAME)).alias("name")
    logins = _get_request_inputs(requests, "login").select("request_id", name)
    return join_group_aggregate(logins, ["name"], F.count("*").alias("logins")).select(
        "request_id",
        F.format_string(CUSTOM_ID, "name").alias("account_id"),
        F.format_string(CUSTOM_LABEL, "name").alias("label"),
        "logins",
    )


def summarize_accounts(
    accounts: DataFrame, behavior: DataFrame | None, saved_lists: DataFrame
) -> DataFrame:
    """Return each account's source user, behaviour group and saved song count."""
    with_groups = with_behavior_group(with_user_id(accounts), behavior)
    return with_groups.join(
        saved_lists.groupBy("account_id").count(), "account_id", "left"
    ).selectExpr(
        "account_id",
        "source_userid",
        f"if(is_custom, '{CUSTOM_GROUP}', behavior_group) AS behavior_group",
        "int(coalesce(count, 0)) AS saved_count",
    )


def get_listening_history(
    accounts: DataFrame, behavior: DataFrame | None, listens: DataFrame
) -> DataFrame:
    """Return the most recent plays and the behaviour group of each account's source user."""
    account_users = with_user_id(accounts).select("account_id", "userid")
    recent_listens = get_recent_listens(
        lookup_join(
            listens, account_users.select("userid").distinct(), ["userid"], "semi"
        )
    )
    return lookup_join(
        with_behavior_group(account_users, behavior), recent_listens, ["userid"]
    ).select(
        "account_id",
        "userid",
        "behavior_group",
        "position",
        "played_at",
        "artist_name",
        "track_name",
    )


def validate_lookups(
    requests: DataFrame, assignments: DataFrame, listens: DataFrame
) -> DataFrame:
    """Flag whether each requested ``userid`` has a segment assignment and whether it has any plays."""
    lookups = _get_request_inputs(requests, "lookup").withColumnRenamed(
        "typed", "userid"
    )
    checks = {"is_valid": assignments, "has_listens": listens}
    for flag_col, table in checks.items():
        known_users = (
            table.filter("userid != ''")
            .select("userid")
            .distinct()
            .withColumn(flag_col, F.lit(True))
        )
        lookups = lookup_join(lookups, known_users, ["userid"], "left")
    return lookups.fillna(False, list(checks)).select("request_id", "userid", *checks)


def build_user_directory(
    users: DataFrame, source: str, limit: int = DIRECTORY_LIMIT
) -> DataFrame:
    """Return the lowest ``limit`` distinct user ids with their ``position`` and ``source`` name."""
    ranked = top_n_overall(
        users.select("userid").dropna().distinct(), ["userid"], limit, "position"
    )
    return ranked.select("position", "userid", F.lit(source).alias("source"))


def _get_request_inputs(requests: DataFrame, kind: str) -> DataFrame:
    """Return deduplicated requests of the given ``kind``, with the trimmed input text as ``typed``."""
    return (
        requests.filter(f"kind = '{kind}'")
        .select("request_id", strip("typed_text").alias("typed"))
        .distinct()
    )
