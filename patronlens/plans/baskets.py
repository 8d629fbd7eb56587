"""Plans for market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.analytics import baskets
from patronlens.sources.dataset import Dataset

_BASKETS_CTE = """
baskets AS (
    SELECT DISTINCT invoice_number, stock_code FROM user_purchase
    WHERE quantity > 0 AND invoice_number IS NOT NULL AND stock_code IS NOT NULL
),
total(n) AS (SELECT count(DISTINCT invoice_number) FROM baskets)"""

_PAIRS_CTE = f"""{_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM baskets),
pairs AS (
    SELECT a.stock_code AS a, b.stock_code AS b, a.n AS n_a, b.n AS n_b, count(*) AS shared
    FROM counted a JOIN counted b USING (invoice_number)
    WHERE a.stock_code < b.stock_code GROUP BY ALL HAVING count(*) >= 3
)"""


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought together, with confidence and lift."""
    return baskets.basket_pairs(Dataset(spark, data_dir).purchases())


BASKET_PAIRS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT a AS stock_code_a, b AS stock_code_b, shared AS basket_count,
       shared / n_a AS confidence_a, shared / n_b AS confidence_b,
       confidence_a / (n_b / (FROM total)) AS lift
FROM pairs
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of three to five products."""
    return baskets.frequent_baskets(Dataset(spark, data_dir).purchases())


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
contained(invoice_number, codes) AS (
    SELECT invoice_number, [stock_code] FROM baskets
    UNION ALL
    SELECT invoice_number, list_append(codes, stock_code)
    FROM contained JOIN baskets USING (invoice_number)
    WHERE stock_code > codes[-1] AND len(codes) < 5
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code) >= greatest(5, (FROM total) / 1000)
)
SELECT array_to_string(codes, '|') AS stock_codes, len(codes)::INT AS set_size,
       count(*) AS basket_count, count(*) / (FROM total) AS support
FROM contained WHERE len(codes) >= 3 GROUP BY codes
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: connected components of the frequent co-purchase graph."""
    return baskets.product_families(Dataset(spark, data_dir).purchases())


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_PAIRS_CTE},
links AS (
    SELECT unnest([a, b]) AS one, unnest([b, a]) AS other
    FROM pairs WHERE 10 * shared >= n_a + n_b - shared
),
reach(stock_code, kin) AS (
    SELECT stock_code, stock_code FROM baskets
    UNION
    SELECT stock_code, other FROM reach JOIN links ON kin = one
)
SELECT stock_code, min(kin) AS family_code, count(*) AS family_size FROM reach GROUP BY ALL
"""


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five approximate nearest neighbors by products purchased."""
    return baskets.similar_customers(Dataset(spark, data_dir).purchases())
