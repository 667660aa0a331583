"""DuckDB reference SQL defining the expected results of the product queries."""

from tablewright.plans import sql
from tablewright.plans.audit.sql import ARCHIVED_LISTINGS
from tablewright.sources.tables import PRODUCTS

_TYPES = {
    **dict.fromkeys(PRODUCTS.columns[:5], "string"),
    **dict.fromkeys(PRODUCTS.columns[5:], "double"),
    "type_currency": "string",
    "discount_percentage": "double",
    "potential_revenue": "double",
    "potential_loss_from_discount": "double",
}
_NUMERIC = [name for name, data_type in _TYPES.items() if data_type == "double"]
_PRICE = "'^([^0-9]+)([0-9.,]+)'"


def amount(price: str) -> str:
    """Build an expression that extracts the numeric amount from a price string."""
    return sql.grouped_number(f"regexp_extract({price}, {_PRICE}, 2)")


def _extract_currency(price: str) -> str:
    prefix = sql.strip(f"regexp_extract({price}, {_PRICE}, 1)")
    return f"CASE WHEN regexp_matches({price}, {_PRICE}) THEN {prefix} END"


def priced_listings(listings: str) -> str:
    """Build a query that parses `listings`, drops unpriced rows and adds derived metrics."""
    return f"""
    SELECT *,
        CASE WHEN actual_price = 0 THEN 0
             ELSE round_even((actual_price - discount_price) / actual_price * 100 * 100, 0) / 100
             END AS discount_percentage,
        discount_price * no_of_ratings AS potential_revenue,
        (actual_price - discount_price) * no_of_ratings AS potential_loss_from_discount
    FROM (
        SELECT * REPLACE (
                {sql.number("ratings")} AS ratings,
                {sql.grouped_number("no_of_ratings")} AS no_of_ratings,
                coalesce({amount("discount_price")}, {amount("actual_price")}) AS discount_price,
                coalesce({amount("actual_price")}, {amount("discount_price")}) AS actual_price),
            {_extract_currency("actual_price")} AS type_currency
        FROM {listings})
    WHERE actual_price IS NOT NULL"""


_PRICED = priced_listings("product_listings")

CLEAN_PRODUCTS = (
    f"{_PRICED} QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_id) = 1"
)


def _with_products_cte(query: str) -> str:
    return f"WITH products AS MATERIALIZED ({CLEAN_PRODUCTS}) SELECT * FROM ({query})"


LISTINGS_WITHOUT_MISSING_TOKENS = f"""
SELECT row_id,
    {", ".join(f"{sql.without_missing_token(name)} AS {name}" for name in PRODUCTS.columns)}
FROM product_listings"""

PARSE_RATINGS = f"""
SELECT row_id, {sql.number("ratings")} AS ratings,
    {sql.grouped_number("no_of_ratings")} AS no_of_ratings
FROM product_listings"""

STAR_RATINGS = f"SELECT row_id, ratings FROM ({PARSE_RATINGS})"

RATING_COUNTS = f"SELECT row_id, no_of_ratings FROM ({PARSE_RATINGS})"

SPLIT_CURRENCY = f"""
SELECT row_id,
    {_extract_currency("actual_price")} AS type_currency, {amount("actual_price")} AS actual_price,
    {_extract_currency("discount_price")} AS discount_currency, {amount("discount_price")} AS discount_price
FROM product_listings"""

COALESCE_PRICES = f"""
SELECT row_id, coalesce(discount_price, actual_price) AS discount_price,
    coalesce(actual_price, discount_price) AS actual_price
FROM ({SPLIT_CURRENCY})"""

DROP_UNPRICED = f"SELECT row_id, name, discount_price, actual_price FROM ({_PRICED})"

DISCOUNT_PERCENTAGE = f"SELECT row_id, discount_percentage FROM ({_PRICED})"

POTENTIAL_REVENUE = f"SELECT row_id, potential_revenue FROM ({_PRICED})"

POTENTIAL_LOSS = f"SELECT row_id, potential_loss_from_discount FROM ({_PRICED})"

FIRST_LISTINGS = """
SELECT * FROM product_listings QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_id) = 1"""

FIRST_ROWS = "SELECT * FROM product_listings ORDER BY row_id LIMIT 5"

DUPLICATE_LISTINGS = f"""
SELECT {sql.duplicate_rows("product_listings", PRODUCTS.columns)} AS duplicate_rows
FROM product_listings"""

PROFILE_PRODUCTS = sql.profile("product_listings", PRODUCTS.columns)

WRITE_CLEANED = _with_products_cte("SELECT * EXCLUDE (row_id) FROM products")

PRODUCT_RATINGS = _with_products_cte(
    """
SELECT p.name AS "Name", p.no_of_ratings AS "Ratings", p.ratings AS "Avg_Rating" FROM products p"""
)

CATALOGUE_TOTALS = _with_products_cte(
    sql.metrics(
        "products",
        {
            "Products": "count(*)",
            "Rated": "count(ratings)",
            "Discounted": "count(*) FILTER (WHERE discount_percentage > 0)",
        },
    )
)

COLUMN_INFO = _with_products_cte(sql.column_info("products", _TYPES))

NULL_COUNTS = f"SELECT column_name, missing_count FROM ({COLUMN_INFO})"

CELLS_BY_TYPE = f"""
SELECT data_type, count(*) AS count, CAST(sum(non_null) AS BIGINT) AS non_null
FROM ({COLUMN_INFO}) GROUP BY data_type"""

NUMERIC_STATS = _with_products_cte(sql.numeric_stats("products", _NUMERIC))

_SUMMARY = sql.metrics(
    "products",
    {
        "Avg Price": "avg(actual_price)",
        "Median Price": "median(actual_price)",
        "Avg Discount %": "avg(discount_percentage)",
        "Total Potential Revenue": "coalesce(sum(potential_revenue), 0)",
        "Total Potential Loss (Discount)": "coalesce(sum(potential_loss_from_discount), 0)",
    },
)
PRODUCT_SUMMARY = _with_products_cte(_SUMMARY)

_MAX_DISCOUNT = """
SELECT name, discount_percentage, actual_price AS price FROM products
ORDER BY discount_percentage DESC, row_id LIMIT 1"""
MAX_DISCOUNT_PRODUCT = _with_products_cte(_MAX_DISCOUNT)

_BEST_SELLING = """
SELECT name, p.no_of_ratings AS ratings, p.ratings AS avg_rating FROM products p
WHERE no_of_ratings IS NOT NULL ORDER BY no_of_ratings DESC, row_id LIMIT 1"""
BEST_SELLING = _with_products_cte(_BEST_SELLING)

_TOP_REVENUE = """
SELECT CAST(row_number() OVER (ORDER BY potential_revenue DESC NULLS LAST, row_id) AS INTEGER)
    AS position, name, potential_revenue
FROM products QUALIFY position <= 5"""
TOP5_REVENUE = _with_products_cte(_TOP_REVENUE)

_PRICE_BINS = f"""
SELECT bin, lo, hi, label AS price_range, count
FROM ({sql.histogram("SELECT 0 AS grp, actual_price AS x FROM products")})"""
PRICE_DISTRIBUTION = _with_products_cte(_PRICE_BINS)

PRODUCT_REPORTS = _with_products_cte(
    sql.union(
        [
            *sql.technical_report_queries("products", _TYPES, _NUMERIC),
            sql.figures("Business_Summary", _SUMMARY, "metric", "value"),
            sql.figures(
                "Max_Discount_Product",
                _MAX_DISCOUNT,
                "name",
                "discount_percentage price",
            ),
            sql.figures("Best_Selling", _BEST_SELLING, "name", "ratings avg_rating"),
            sql.figures(
                "Top5_Revenue", _TOP_REVENUE, "name", "position potential_revenue"
            ),
            sql.figures("Price_Distribution", _PRICE_BINS, "bin", "lo hi count"),
        ]
    )
)

CATEGORY_REPORTS = f"""
WITH products AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY main_category, sub_category) AS grp FROM ({_PRICED})
    QUALIFY row_number() OVER (PARTITION BY main_category, sub_category, name ORDER BY row_id) = 1),
binned AS (
    SELECT grp, list(count ORDER BY bin) AS bin_counts
    FROM ({sql.histogram("SELECT grp, actual_price AS x FROM products")}) GROUP BY grp)
SELECT main_category, sub_category, count(*) AS products, avg(actual_price) AS avg_price,
    median(actual_price) AS median_price, avg(discount_percentage) AS avg_discount,
    coalesce(sum(potential_revenue), 0) AS total_revenue,
    coalesce(sum(potential_loss_from_discount), 0) AS total_loss,
    first(name ORDER BY discount_percentage DESC, row_id) AS max_discount_name,
    first(name ORDER BY no_of_ratings DESC, row_id) FILTER (WHERE no_of_ratings IS NOT NULL)
        AS best_selling_name,
    list(name ORDER BY potential_revenue DESC NULLS LAST, row_id)[1:5] AS top5_names,
    any_value(bin_counts) AS bin_counts
FROM products JOIN binned USING (grp)
GROUP BY main_category, sub_category"""

DISCOUNT_BAND_RATINGS = _with_products_cte("""
SELECT main_category,
    CAST(CASE WHEN discount_percentage < 0 THEN -10 ELSE floor(discount_percentage / 10) * 10 END
        AS INTEGER) AS band,
    count(*) AS products, avg(ratings) AS avg_rating,
    weighted_avg(ratings, no_of_ratings) AS weighted_rating,
    coalesce(sum(potential_revenue), 0) AS total_revenue,
    coalesce(sum(potential_loss_from_discount), 0) AS total_loss
FROM (SELECT * REPLACE (CASE WHEN no_of_ratings > 0 THEN no_of_ratings END AS no_of_ratings)
      FROM products)
GROUP BY main_category, band""")

PRICE_OUTLIERS = _with_products_cte("""
SELECT row_id, sub_category, actual_price,
    q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
    CASE WHEN actual_price < low_fence THEN 'low' ELSE 'high' END AS side
FROM (SELECT *, quantile_cont(actual_price, 0.25) OVER (PARTITION BY sub_category) AS q1,
             quantile_cont(actual_price, 0.75) OVER (PARTITION BY sub_category) AS q3
      FROM products)
WHERE actual_price < low_fence OR actual_price > high_fence""")

REVENUE_CONCENTRATION = _with_products_cte("""
SELECT row_id, row_number() OVER ranking AS position, potential_revenue,
    sum(potential_revenue) OVER ranking / sum(potential_revenue) OVER () AS cumulative_share
FROM products WHERE potential_revenue > 0
WINDOW ranking AS (ORDER BY potential_revenue DESC, row_id)""")

SIMILAR_PRODUCTS = _with_products_cte(f"""
WITH named AS (SELECT *, list_distinct({sql.tokenize_name("name")}) AS words FROM products),
pairs AS (
    SELECT a.row_id AS row_id_a, b.row_id AS row_id_b,
        len(list_intersect(a.words, b.words)) AS shared,
        len(a.words) + len(b.words) - shared AS either,
        b.discount_price - a.discount_price AS price_gap
    FROM named a JOIN named b ON a.sub_category = b.sub_category AND a.row_id < b.row_id)
SELECT row_id_a, row_id_b, shared / either AS similarity, price_gap
FROM pairs WHERE shared > 0 AND 5 * shared >= 4 * either""")

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT row_id, 'name ' || name AS link FROM product_listings WHERE name <> ''
    UNION ALL SELECT row_id, 'image ' || image FROM product_listings WHERE image <> ''),
spokes AS (SELECT row_id, min(row_id) OVER (PARTITION BY link) AS hub FROM links),
edges AS MATERIALIZED (
    SELECT row_id AS here, hub AS there FROM spokes UNION SELECT hub, row_id FROM spokes),
reached(row_id, origin) AS (
    SELECT row_id, row_id FROM product_listings
    UNION SELECT there, origin FROM reached JOIN edges ON here = row_id WHERE there > origin)
SELECT row_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY row_id"""

QUARANTINE_PRODUCTS = sql.union(
    [
        f"""SELECT row_id, 'duplicate_name' AS reason, CAST(NULL AS VARCHAR) AS raw_value,
            min(row_id) OVER (PARTITION BY name) AS kept_row_id
        FROM ({_PRICED}) QUALIFY kept_row_id < row_id""",
        f"""SELECT row_id, 'unpriced', NULL, NULL FROM product_listings
        WHERE row_id NOT IN (SELECT row_id FROM ({_PRICED}))""",
        *(
            f"""SELECT row_id, 'bad_{name}', {name}, NULL FROM product_listings
            WHERE {name} IS NOT NULL AND {parse(name)} IS NULL"""
            for name, parse in (
                ("ratings", sql.number),
                ("no_of_ratings", sql.grouped_number),
                ("discount_price", amount),
                ("actual_price", amount),
            )
        ),
    ]
)

UPSERT_PRODUCT_FEED = _with_products_cte(f"""
SELECT row_id, {", ".join(_TYPES)}, fetched_at,
    CASE WHEN fetched_at IS NULL THEN 'kept'
         WHEN bool_or(fetched_at IS NULL) OVER (PARTITION BY name) THEN 'updated'
         ELSE 'inserted' END AS status
FROM (SELECT * FROM products UNION ALL BY NAME ({priced_listings("product_feed")}))
QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC NULLS LAST, row_id DESC) = 1
""")

_OBSERVED = f"""
SELECT name, fetched_at, main_category, discount_price, actual_price,
    [discount_price, actual_price] AS prices
FROM ({priced_listings("product_feed")}) WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, fetched_at ORDER BY row_id DESC) = 1"""

VERIFY_DISCOUNTS = f"""
SELECT name, fetched_at, discount_price, actual_price,
    count(*) OVER past AS past_observations, min(discount_price) OVER past AS lowest_past_price,
    actual_price - discount_price AS claimed_saving,
    lowest_past_price - discount_price AS real_saving,
    CASE WHEN past_observations = 0 THEN 'unknown'
         WHEN discount_price < lowest_past_price THEN 'real'
         WHEN actual_price > max(actual_price) OVER past THEN 'list_raised'
         ELSE 'no_saving' END AS verdict
FROM ({_OBSERVED})
WINDOW past AS (PARTITION BY name ORDER BY epoch_us(fetched_at)
    RANGE BETWEEN {168 * 3600 * 10**6} PRECEDING AND 1 PRECEDING)
QUALIFY discount_price < actual_price"""

PRODUCT_PRICE_HISTORY = f"""
WITH observed AS ({_OBSERVED}),
marked AS (
    SELECT *, prices IS DISTINCT FROM lag(prices) OVER (PARTITION BY name ORDER BY fetched_at)
        AS changed
    FROM observed),
numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY name ORDER BY fetched_at) AS run FROM marked)
SELECT name, CAST(run AS INTEGER) AS version, discount_price, actual_price,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY name ORDER BY run) AS valid_to,
    count(*) AS observations
FROM numbered GROUP BY name, run, discount_price, actual_price"""

DAILY_PRICE_INDEX = f"""
WITH closing AS (
    SELECT name, main_category, CAST(fetched_at AS DATE) AS day, discount_price AS price
    FROM ({_OBSERVED}) WHERE discount_price > 0
    QUALIFY row_number() OVER (PARTITION BY name, day ORDER BY fetched_at DESC) = 1),
days AS (
    SELECT own.main_category, own.day, count(*) AS products, count(earlier.price) AS matched,
        coalesce(geomean(own.price / earlier.price), 1) AS daily_ratio
    FROM closing own LEFT JOIN closing earlier
        ON earlier.name = own.name AND earlier.day = own.day - 1
        AND earlier.main_category IS NOT DISTINCT FROM own.main_category
    GROUP BY ALL)
SELECT *, 100 * product(daily_ratio) OVER (PARTITION BY main_category ORDER BY day) AS price_index
FROM days"""

FIRST_PRICED_RECORDS = f"""
{priced_listings(f"({ARCHIVED_LISTINGS})")}
QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_id, record_no) = 1"""

_COMPARED = [name for name in _TYPES if name != "name"]
_DIFFERING = ", ".join(
    f"if(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in _COMPARED
)

CATALOGUE_CHANGES = f"""
SELECT * FROM (
    SELECT coalesce(n.name, o.name) AS name,
        CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed'
             ELSE 'changed' END AS change,
        if(change = 'changed', [c FOR c IN [{_DIFFERING}] IF c IS NOT NULL], NULL)
            AS changed_columns,
        {", ".join(f"if(change = 'removed', o.{c}, n.{c}) AS {c}" for c in _COMPARED)}
    FROM ({CLEAN_PRODUCTS}) o
    FULL JOIN ({FIRST_PRICED_RECORDS}) n ON o.name IS NOT DISTINCT FROM n.name)
WHERE changed_columns IS DISTINCT FROM []"""
