"""Identity resolution: find accounts that belong to the same person, which key uniqueness tests cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_replace,
)

from orecart.functions.text import normalize_text
from orecart.operators.components import connected_components
from orecart.operators.near_text import find_similar_pairs
from orecart.operators.skew import find_hot_keys, salted_join
from orecart.sources.scratch import materialize

MAX_TYPOS = 2
# An email shared by more accounts than this is treated as a placeholder and does not identify a person.
MAX_ACCOUNTS_PER_ADDRESS = 20
# Once this many accounts share a name and email, pair generation is split across multiple tasks.
ACCOUNTS_PER_TILE = 256


def find_similar_accounts(
    users: DataFrame, max_distance: int = MAX_TYPOS, tile_size: int = ACCOUNTS_PER_TILE
) -> DataFrame:
    """Return all pairs of user ids with the same name and an email edit distance of at most ``max_distance``.

    Case and extra spaces are ignored. Distinct emails are matched first and then expanded into id pairs,
    so the cost scales with the input and output size, however common a name is.
    """
    match_keys = ["group", "text"]
    normalized_name = regexp_replace(normalize_text("full_name"), " +", " ")
    normalized_df = users.select(
        "user_id", normalized_name.alias("group"), normalize_text("email").alias("text")
    )
    is_valid = isnotnull("user_id") & (col("group") != "") & (col("text") != "")
    accounts = materialize(normalized_df.filter(is_valid).distinct())

    email_counts = accounts.groupBy(*match_keys).count()
    fuzzy_matches = find_similar_pairs(
        email_counts.drop("count"), max_distance
    ).withColumnRenamed("text_a", "text")
    exact_matches = email_counts.filter(col("count") > 1).select(
        *match_keys, col("text").alias("text_b")
    )
    matches = fuzzy_matches.unionByName(exact_matches.withColumn("distance", lit(0)))

    # Salt the hot keys so that each bucket of accounts is joined to its matches in a separate task.
    hot_keys = find_hot_keys(accounts, match_keys, hot_rows=tile_size)
    matched_accounts = hot_keys.join(accounts, matches, "inner").select(
        "group",
        col("text_b").alias("text"),
        col("user_id").alias("other_id"),
        "distance",
    )
    pairs = hot_keys.join(accounts, matched_accounts, "inner").filter(
        col("user_id") != col("other_id")
    )
    return pairs.groupBy(
        least("user_id", "other_id").alias("user_id_a"),
        greatest("user_id", "other_id").alias("user_id_b"),
    ).agg(F.min("distance").cast("long").alias("email_distance"))


def resolve_identities(
    users: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_ADDRESS
) -> DataFrame:
    """Return each user id with the smallest id (``person_id``) and the size of its connected component.

    Ids are linked transitively by shared emails in ``users``, which may span multiple dates.
    """
    normalized_df = users.dropna(subset="user_id").select(
        "user_id", normalize_text("email").alias("address")
    )
    user_emails = materialize(normalized_df.distinct())
    valid_emails = user_emails.filter(col("address") != "")
    email_stats = valid_emails.groupBy("address").agg(
        F.min("user_id").alias("first_holder"), count("*").alias("accounts")
    )
    shared_emails = email_stats.filter(col("accounts").between(2, max_accounts)).drop(
        "accounts"
    )
    # An edge from each account to the smallest id with the same email connects them without generating all pairs.
    components = connected_components(
        salted_join(valid_emails, shared_emails, ["address"], "inner").select(
            "user_id", "first_holder"
        )
    )

    members = components.select(
        col("node").alias("user_id"), col("root").alias("person_id")
    )
    group_sizes = members.groupBy("person_id").agg((count("*") + 1).alias("group_size"))
    linked_users = salted_join(members, group_sizes, ["person_id"]).unionByName(
        group_sizes.withColumn("user_id", col("person_id"))
    )
    return (
        user_emails.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id",
            coalesce("person_id", "user_id").alias("person_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
