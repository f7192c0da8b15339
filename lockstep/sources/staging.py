"""The staging models as Spark SQL, for consumers who don't have this library.

The logic comes from the operators that build the marts, and pairs are generated the same way: they are hashed into
buckets (`lane`), a ticker's returns are replicated to each bucket as one array per year, and the arrays are exploded
after the last join. This avoids skew on the anchor ticker and never shuffles individual (pair, date) rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.returns import (
    CLEAN_COLUMNS,
    VALID_CLOSE_SQL,
    LOG_RETURN_SQL,
    PACKED_ENTRIES_SQL,
)
from lockstep.session import get_shuffle_partitions

MODELS = ("stg_prices", "stg_returns", "int_returns_paired")

# CTEs in dependency order: each may reference earlier ones.
_STAGING_SQL = {
    "clean": f"SELECT {', '.join(CLEAN_COLUMNS)}, anchor FROM {{prices}} WHERE {VALID_CLOSE_SQL}",
    "stg_prices": "SELECT * EXCEPT (anchor) FROM clean",
    "calendar": "SELECT DISTINCT price_date FROM clean WHERE ticker = anchor",
    "closes": """
        SELECT /*+ BROADCAST(calendar) */ ticker, price_date, max((adj_close, asset_name, asset_class)) AS best
        FROM clean JOIN calendar USING (price_date)
        GROUP BY ticker, price_date""",
    "lagged": """
        SELECT ticker, price_date, best.*,
               lag(best.adj_close) OVER (PARTITION BY ticker ORDER BY price_date) AS previous
        FROM closes""",
    "stg_returns": f"""
        SELECT ticker, asset_name, asset_class, price_date, adj_close, {LOG_RETURN_SQL} AS log_return
        FROM lagged
        WHERE previous IS NOT NULL""",
    # Omitting the asset name and class lets Spark find the max close with a hash aggregate instead of a sort aggregate.
    "bare_closes": """
        SELECT /*+ BROADCAST(calendar), REPARTITION({n_lanes}, ticker) */
               ticker, price_date, max(adj_close) AS adj_close
        FROM clean JOIN calendar USING (price_date)
        GROUP BY ticker, price_date""",
    "bare_returns": f"""
        SELECT ticker, price_date, {LOG_RETURN_SQL} AS log_return
        FROM (SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY price_date) AS previous FROM bare_closes)
        WHERE previous IS NOT NULL""",
    "packed": f"""
        SELECT ticker, new_year, {PACKED_ENTRIES_SQL} AS returns
        FROM (
            SELECT ticker, trunc(price_date, 'year') AS new_year,
                   sort_array(collect_list(struct(dayofyear(price_date) - 1 AS slot, log_return))) AS entries
            FROM bare_returns
            GROUP BY ALL)""",
    "seats": """
        SELECT DISTINCT universe_id, ticker, n_blocks
        FROM {universe_members}
        JOIN (
            SELECT universe_id, greatest(approx_count_distinct(ticker) DIV 8, 1) AS n_blocks
            FROM {universe_members}
            GROUP BY universe_id) USING (universe_id)""",
    "facings": """
        SELECT /*+ REPARTITION({n_lanes}, universe_id, low, high) */ *
        FROM (
            SELECT universe_id, ticker, pmod(xxhash64(ticker), n_blocks) AS block, facing,
                   least(block, facing) AS low, greatest(block, facing) AS high
            FROM seats LATERAL VIEW explode(sequence(0, n_blocks - 1)) AS facing)""",
    "pairs": """
        SELECT /*+ MERGE(one) */ one.ticker AS ticker_a, other.ticker AS ticker_b,
               pmod(min(xxhash64(universe_id, low, high)), {n_lanes}) AS lane
        FROM facings one JOIN facings other USING (universe_id, low, high)
        WHERE one.ticker < other.ticker AND (one.block != other.block OR low = high)
        GROUP BY one.ticker, other.ticker""",
    # Both sides of a pair reuse this CTE only if Spark infers no one-sided filter, hence IS NOT NULL and OUTER below.
    "delivered": """
        SELECT /*+ REPARTITION({n_lanes}, ticker, lane) */ ticker, lane, new_year, returns
        FROM (SELECT DISTINCT lane, explode(array(ticker_a, ticker_b)) AS ticker FROM pairs)
        JOIN packed USING (ticker)
        WHERE new_year IS NOT NULL""",
    "halves": """
        SELECT /*+ MERGE(a) */ ticker_a, ticker_b, pairs.lane, new_year, returns AS returns_a
        FROM pairs JOIN delivered a ON a.ticker = ticker_a AND a.lane = pairs.lane""",
    "int_returns_paired": """
        SELECT /*+ MERGE(b) */ b.new_year + slot AS price_date, ticker_a, ticker_b, return_a,
               get(b.returns, slot) AS return_b
        FROM halves JOIN delivered b ON b.ticker = ticker_b AND b.lane = halves.lane AND b.new_year = halves.new_year
        LATERAL VIEW OUTER posexplode(returns_a) AS slot, return_a
        WHERE return_a IS NOT NULL AND get(b.returns, slot) IS NOT NULL""",
}


def statement(model_name: str, prices: str, universe_members: str, n_lanes: int) -> str:
    """Build a model's SQL query over two tables or subqueries. `prices` must include an extra `anchor` column."""
    cte_names = list(_STAGING_SQL)[: list(_STAGING_SQL).index(model_name) + 1]
    cte_template = ", ".join(
        f"{cte_name} AS ({_STAGING_SQL[cte_name]})" for cte_name in cte_names
    )
    cte_sql = cte_template.format(
        prices=prices, universe_members=universe_members, n_lanes=n_lanes
    )
    return f"WITH {cte_sql} SELECT * FROM {model_name}"


def build_model(
    model_name: str, prices_df: DataFrame, members_df: DataFrame, anchor: str
) -> DataFrame:
    """Build a staging model's DataFrame from its SQL query."""
    spark = prices_df.sparkSession
    query = statement(
        model_name, "{prices}", "{members}", get_shuffle_partitions(spark)
    )
    return spark.sql(
        query, prices=prices_df.withColumn("anchor", F.lit(anchor)), members=members_df
    )
