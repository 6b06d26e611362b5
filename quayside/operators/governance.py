"""Governed reads: grants, tag-based column hiding and column masks.

Policies live in three small control tables: ``access_grants`` (memberships,
schema USAGE, table SELECT and tag SELECT), ``column_tags`` (sensitivity tags
on tables and columns) and ``mask_policies`` (a constant that replaces a
column's value for a role, highest priority first).  A user's policy is
resolved once, from those tables, into a projection of the data: columns the
user may not see are dropped, masked columns are replaced by their mask, and
the caller's own filters run on top of that projection, so they never see
unmasked values.  This is an access layer over DataFrames, not a security
boundary: whoever can read the files can bypass it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class AccessDenied(PermissionError):
    """Raised when a user lacks the grants a read needs."""


@dataclass
class UserPolicy:
    """What one user may do, resolved from the control tables."""

    user: str
    roles: set[str] = field(default_factory=set)
    usage: set[str] = field(default_factory=set)       # schemas
    selectable: set[str] = field(default_factory=set)  # schema.table
    tags: set[str] = field(default_factory=set)        # key=value

    def may_read(self, schema: str, table: str) -> bool:
        return schema in self.usage and f"{schema}.{table}" in self.selectable


def users(grants: DataFrame) -> list[str]:
    """Grantees of type user, sorted."""
    rows = grants.where(F.col("grantee_type") == "user").select("grantee").distinct().collect()
    return sorted(r["grantee"] for r in rows)


def resolve_policies(grants: DataFrame) -> dict[str, UserPolicy]:
    """Each user's roles and the privileges those roles hold.

    The grants table is a small control table; it is read once to the driver
    and turned into per-user projections.
    """
    rows = grants.select("grantee", "grantee_type", "privilege", "object_type",
                         "object_name").distinct().collect()
    members: dict[str, set[str]] = {}
    held: dict[str, list[tuple[str, str, str]]] = {}
    for r in rows:
        if r["privilege"] == "MEMBER" and r["object_type"] == "role":
            members.setdefault(r["grantee"], set()).add(r["object_name"])
        else:
            held.setdefault(r["grantee"], []).append(
                (r["privilege"], r["object_type"], r["object_name"]))
    out = {}
    for user in sorted({r["grantee"] for r in rows if r["grantee_type"] == "user"}):
        policy = UserPolicy(user, roles=set(members.get(user, set())))
        for principal in policy.roles:
            for privilege, object_type, name in held.get(principal, []):
                if privilege == "USAGE" and object_type == "schema":
                    policy.usage.add(name)
                elif privilege == "SELECT" and object_type == "table":
                    policy.selectable.add(name)
                elif privilege == "SELECT" and object_type == "tag":
                    policy.tags.add(name)
        out[user] = policy
    return out


def table_masks(masks: DataFrame, table: str) -> list[Row]:
    """The mask policies of a table, a short list."""
    return masks.where(F.col("table_name") == table).select(
        "policy_name", "column_name", "role_name", "mask_value", "priority").collect()


def column_masks(policies: list[Row], roles: set[str]) -> dict[str, str]:
    """Column -> mask of the highest-priority policy among ``roles`` (ties go
    to the policy name that sorts first)."""
    chosen: dict[str, tuple] = {}
    for r in policies:
        if r["role_name"] not in roles:
            continue
        rank = (-r["priority"], r["policy_name"])
        if r["column_name"] not in chosen or rank < chosen[r["column_name"]][0]:
            chosen[r["column_name"]] = (rank, r["mask_value"])
    return {col: value for col, (_, value) in chosen.items()}


def apply_masks(df: DataFrame, masks: dict[str, str]) -> DataFrame:
    """Replace masked columns by their constant, nulls included; the column
    keeps its name and place."""
    return df.select(*[F.lit(masks[c]).cast(df.schema[c].dataType).alias(c) if c in masks
                       else F.col(c) for c in df.columns])


def governed_read(df: DataFrame, schema: str, table: str, policy: UserPolicy,
                  masks: DataFrame) -> DataFrame:
    """The user's view of a table: access checked, masks applied.

    Raises ``AccessDenied`` unless one of the user's roles has USAGE on the
    schema and one has SELECT on the table.
    """
    if not policy.may_read(schema, table):
        raise AccessDenied(f"{policy.user} may not read {schema}.{table}")
    return apply_masks(df, column_masks(table_masks(masks, table), policy.roles))


def create_user_view(df: DataFrame, schema: str, table: str, policy: UserPolicy,
                     masks: DataFrame) -> str:
    """Create the user's view of a table in the session and return its quoted name.

    Any SQL query can read it; filters and groups only see masked values.
    Raises ``AccessDenied`` for a user without access.
    """
    name = "`{}`".format(f"{table}_for_{policy.user}".replace("`", "``"))
    governed_read(df, schema, table, policy, masks).createOrReplaceTempView(name)
    return name


def effective_tags(tags: DataFrame) -> dict[str, dict[str | None, set[str]]]:
    """By table, its own tags (key ``None``) and those of its individually tagged columns.

    The tags table is small, and one read of it serves every user and table.
    """
    out: dict[str, dict[str | None, set[str]]] = {}
    for r in tags.collect():
        columns = out.setdefault(r["table_name"], {})
        columns.setdefault(r["column_name"], set()).add(f"{r['tag_key']}={r['tag_value']}")
    return out


def visible_columns(columns: list[str], table_tags: dict[str | None, set[str]],
                    allowed: set[str]) -> list[str]:
    """Columns a SELECT * returns: a column's own tags override its table's;
    untagged columns are visible to everyone."""
    visible = []
    for c in columns:
        needed = table_tags.get(c, table_tags.get(None, set()))
        if needed <= allowed:
            visible.append(c)
    return visible


def govern_columns(df: DataFrame, table_tags: dict[str | None, set[str]],
                   policy: UserPolicy) -> DataFrame:
    """Drop the columns whose tag the user's roles lack."""
    return df.select(*visible_columns(df.columns, table_tags, policy.tags))


def governed_reads(df: DataFrame, schema: str, table: str, policies: list[UserPolicy],
                   masks: DataFrame, user_col: str = "user_name") -> DataFrame:
    """Every permitted user's view of a table in one pass.

    Each row is repeated once per user who may read the table, carrying that
    user's masks; users without access add no rows.  The list of users comes
    from the small grants table and travels with the plan as a literal array,
    so the table is scanned once however many users there are.
    """
    readers = [p for p in policies if p.may_read(schema, table)]
    policies_of_table = table_masks(masks, table)
    per_user = [(p.user, column_masks(policies_of_table, p.roles)) for p in readers]
    masked = sorted({c for _, m in per_user for c in m if c in df.columns})
    if not per_user:
        return df.select(F.lit(None).cast("string").alias(user_col), "*").where(F.lit(False))
    entries = F.array(*[
        F.struct(F.lit(user).alias(user_col),
                 *[F.lit(c in m).alias(f"_has_{i}") for i, c in enumerate(masked)],
                 *[F.lit(m.get(c)).cast("string").alias(f"_mask_{i}")
                   for i, c in enumerate(masked)])
        for user, m in per_user])
    expanded = df.select("*", F.inline(entries))
    out = [F.col(user_col)]
    for c in df.columns:
        if c in masked:
            i = masked.index(c)
            out.append(F.when(F.col(f"_has_{i}"), F.col(f"_mask_{i}").cast(df.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return expanded.select(*out)
