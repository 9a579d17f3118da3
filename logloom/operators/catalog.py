"""Report rows enriched with the board catalog and member accounts.

Ids in URLs are text; catalog ids are numbers.  An id matches when the
number's plain decimal text equals the URL text exactly, so '053' and
'53.html' match nothing.  Reports are aggregated before they are joined,
so joins see one row per distinct id, and the planner picks a broadcast
only when a side's measured size is under its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.tokens import PARSED_LINES_SQL, piece, sql_piece



def _id_text(c: str):
    return F.col(c).cast("string")


def forum_boards_named(forum_hits: DataFrame, boards: DataFrame) -> DataFrame:
    """(forum_id, hits) with board_id, board_name, board_kind and parent_name."""
    b = boards.select(
        _id_text("board_id").alias("b_text"),
        F.col("board_id"),
        F.col("name").alias("board_name"),
        F.col("kind").alias("board_kind"),
        F.col("parent_id"),
    )
    parents = boards.select(F.col("board_id").alias("p_id"), F.col("name").alias("parent_name"))
    named = forum_hits.join(b, forum_hits["forum_id"] == b["b_text"], "left")
    with_parent = named.join(parents, named["parent_id"] == parents["p_id"], "left")
    return with_parent.select("forum_id", "hits", "board_id", "board_name", "board_kind", "parent_name")


def board_categories(boards: DataFrame) -> DataFrame:
    """(board_id, category_id): a group is its own category, a forum's is
    its parent, a sub-board's is its parent's parent; NULL when missing."""
    up = boards.select(F.col("board_id").alias("up_id"), F.col("parent_id").alias("up_parent"))
    b = boards.select("board_id", "kind", "parent_id")
    linked = b.join(up, b["parent_id"] == up["up_id"], "left")
    category = (
        F.when(F.col("kind") == "group", F.col("board_id"))
        .when(F.col("kind") == "forum", F.col("parent_id"))
        .when(F.col("kind") == "sub", F.col("up_parent"))
    )
    return linked.select("board_id", category.alias("category_id"))


def board_category_rollup(forum_hits: DataFrame, boards: DataFrame) -> DataFrame:
    """Matched board hits per (category, board), per category, and overall."""
    cats = board_categories(boards).where(F.col("category_id").isNotNull())
    cats = cats.withColumn("b_text", _id_text("board_id"))
    matched = forum_hits.join(cats, forum_hits["forum_id"] == cats["b_text"], "inner")
    return matched.rollup("category_id", "board_id").agg(F.sum("hits").cast("bigint").alias("hits"))


def profile_hits_with_members(space_hits: DataFrame, members: DataFrame) -> DataFrame:
    """(space_uid, hits) with the owning member's uid, username and group."""
    m = members.select(_id_text("uid").alias("u_text"), "uid", "username", "member_group")
    joined = space_hits.join(m, space_hits["space_uid"] == m["u_text"], "left")
    return joined.select("space_uid", "hits", "uid", "username", "member_group")


BLOG_PREFIX = "/blog-"


def personal_blog_owner_hits(log: DataFrame, members: DataFrame) -> DataFrame:
    """Per blog owner (the text after '/blog-'): hits, distinct visitor ips
    and the owner's username."""
    owner = F.when(F.col("url").startswith(BLOG_PREFIX), piece("url", "-", 1)).alias("owner")
    per_owner = (
        log.select(owner, "ip")
        .where(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(F.count("*").alias("hits"), F.count_distinct("ip").alias("distinct_ips"))
    )
    m = members.select(_id_text("uid").alias("u_text"), "username")
    joined = per_owner.join(m, per_owner["owner"] == m["u_text"], "left")
    return joined.select("owner", "hits", "distinct_ips", "username")


# --- DuckDB oracle SQL ------------------------------------------------------

_FORUM_HITS = (
    "WITH " + PARSED_LINES_SQL + ", fh AS (SELECT forum_id, count(*) AS hits FROM accepted "
    "WHERE forum_id IS NOT NULL GROUP BY forum_id)\n"
)
_SPACE_HITS = (
    "WITH " + PARSED_LINES_SQL + ", sh AS (SELECT space_uid, count(*) AS hits FROM accepted "
    "WHERE space_uid IS NOT NULL GROUP BY space_uid)\n"
)

FORUM_BOARDS_NAMED_SQL = _FORUM_HITS + (
    "SELECT fh.forum_id, fh.hits, b.board_id, b.name AS board_name, b.kind AS board_kind, "
    "p.name AS parent_name FROM fh LEFT JOIN boards b ON fh.forum_id = CAST(b.board_id AS VARCHAR) "
    "LEFT JOIN boards p ON b.parent_id = p.board_id"
)
BOARD_CATEGORY_ROLLUP_SQL = _FORUM_HITS + (
    ", cats AS (SELECT b.board_id, CASE b.kind WHEN 'group' THEN b.board_id WHEN 'forum' THEN b.parent_id "
    "WHEN 'sub' THEN p.parent_id END AS category_id FROM boards b LEFT JOIN boards p ON b.parent_id = p.board_id) "
    "SELECT category_id, board_id, CAST(sum(hits) AS BIGINT) AS hits FROM fh "
    "JOIN cats ON fh.forum_id = CAST(cats.board_id AS VARCHAR) WHERE category_id IS NOT NULL "
    "GROUP BY ROLLUP (category_id, board_id)"
)
PROFILE_HITS_WITH_MEMBERS_SQL = _SPACE_HITS + (
    "SELECT sh.space_uid, sh.hits, m.uid, m.username, m.member_group FROM sh "
    "LEFT JOIN members m ON sh.space_uid = CAST(m.uid AS VARCHAR)"
)
PERSONAL_BLOG_OWNER_HITS_SQL = (
    "WITH "
    + PARSED_LINES_SQL
    + ", bo AS (SELECT owner, count(*) AS hits, count(DISTINCT ip) AS distinct_ips FROM ("
    + f"SELECT ip, {sql_piece('url', '-', 1)} AS owner FROM accepted WHERE starts_with(url, '/blog-')) "
    "WHERE owner IS NOT NULL GROUP BY owner)\n"
    "SELECT bo.owner, bo.hits, bo.distinct_ips, m.username FROM bo "
    "LEFT JOIN members m ON bo.owner = CAST(m.uid AS VARCHAR)"
)
