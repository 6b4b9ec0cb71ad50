"""Access control analysis over the grant log. A grant is active while its ``deleted_on`` is null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillstar.functions.times import utc_date
from tillstar.operators.graph import follow, keep_shortest, shortest_paths

#: Composite key that identifies a grant in the log.
GRANT_KEY = (
    "grantee_name",
    "granted_to",
    "privilege",
    "granted_on",
    "name",
    "table_catalog",
    "table_schema",
)


def build_role_inventory(grants: DataFrame) -> DataFrame:
    """Return the active grants to roles, which are the basis for every access review."""
    return _get_active_grants(grants, "ROLE").select(
        col("grantee_name").alias("role_name"),
        "privilege",
        "granted_on",
        col("name").alias("object_name"),
        col("table_catalog").alias("database_name"),
        col("table_schema").alias("schema_name"),
        "granted_by",
        "created_on",
    )


def count_grants(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("role_name", "privilege", "granted_on").agg(
        count("*").alias("grant_count")
    )


def review_grants(
    inventory: DataFrame, object_names: Sequence[str], expected_roles: Sequence[str]
) -> DataFrame:
    """Return the grants on ``object_names``, flagging non-ownership grants to roles outside ``expected_roles``."""
    is_expected = (col("privilege") == "OWNERSHIP") | col("role_name").isin(
        *expected_roles
    )
    return inventory.filter(col("object_name").isin(*object_names)).select(
        "object_name",
        col("granted_on").alias("object_type"),
        "privilege",
        col("role_name").alias("grantee"),
        (~is_expected).alias("is_unexpected"),
    )


def get_direct_role_holders(grants: DataFrame, role: str) -> DataFrame:
    """Return the active grants of ``role`` made directly to users."""
    return (
        _get_role_memberships(grants, "USER")
        .filter(col("name") == role)
        .select(
            col("grantee_name").alias("user_name"),
            col("name").alias("granted_role"),
            "granted_by",
            "created_on",
            utc_date("created_on").alias("granted_date"),
        )
    )


def resolve_effective_roles(grants: DataFrame, admin_role: str) -> DataFrame:
    """Return each user's direct and inherited roles, with the shortest path length in ``hops``.

    The role hierarchy is traversed from directly granted roles. Users far outnumber roles, so are joined once at the end.
    """

    def build_edges(grantee_type: str) -> DataFrame:
        memberships = (
            _get_role_memberships(grants, grantee_type)
            .select("grantee_name", "name")
            .distinct()
        )
        return memberships.toDF("source", "target").withColumn("hops", lit(1))

    direct_roles = build_edges("USER")
    effective_roles = keep_shortest(
        direct_roles.unionByName(
            follow(
                direct_roles,
                shortest_paths(build_edges("ROLE"), direct_roles.select("target")),
            )
        )
    )
    return effective_roles.toDF("user_name", "role_name", "hops").withColumn(
        "is_admin", col("role_name") == admin_role
    )


def _get_active_grants(grants: DataFrame, grantee_type: str) -> DataFrame:
    return grants.filter(
        col("deleted_on").isNull() & (col("granted_to") == grantee_type)
    )


def _get_role_memberships(grants: DataFrame, grantee_type: str) -> DataFrame:
    return _get_active_grants(grants, grantee_type).filter(
        (col("privilege") == "USAGE") & (col("granted_on") == "ROLE")
    )
