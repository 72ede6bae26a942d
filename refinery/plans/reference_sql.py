"""Reference SQL (DuckDB dialect) for the retail queries, used as an independent check.

Each ``*_SQL`` constant computes one query's result from the four landed
tables registered as views ``raw_customers``, ``raw_products``, ``raw_orders``
and ``raw_order_items``.  The constants are assembled from the shared pieces
below so that each rule is written once; they never reuse the Spark code.
Columns stamped with a run time are left out, since no second engine can
reproduce them.
"""

from __future__ import annotations

# -- Rule expressions ----------------------------------------------------------

_WS = r"[ \t\n\x0B\f\r]*"


def _title(x: str) -> str:
    """Lower everything, then upper-case each character at the start or after a space."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(lower({x}), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END"
    )


def _trim(x: str) -> str:
    return f"trim({x}, ' ')"


def _int(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '{_WS}([+-]?[0-9]+){_WS}') "
        f"THEN TRY_CAST(regexp_extract({x}, '^{_WS}([+-]?[0-9]+){_WS}$', 1) AS INTEGER) END"
    )


_DEC = r"([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)"


def _double(x: str) -> str:
    v = f"TRY_CAST(regexp_extract({x}, '^{_WS}{_DEC}{_WS}$', 1) AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({x}, '{_WS}{_DEC}{_WS}') AND isfinite({v}) "
        f"THEN (CASE WHEN {v} = 0 THEN 0.0 ELSE {v} END) END"
    )


def _date(x: str, layouts: list[tuple[str, str]]) -> str:
    parts = " ".join(
        f"WHEN regexp_full_match({x}, '{shape}') AND NOT regexp_matches({x}, '(^|[^0-9])0000($|[^0-9])') "
        f"THEN TRY_CAST(try_strptime({x}, '{fmt}') AS DATE)"
        for shape, fmt in layouts
    )
    return f"(CASE {parts} END)"


_ISO = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")
_SLASH = (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")
_DOT = (r"[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}", "%d.%m.%Y")
_MON = (r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y")


def clean_customer_name(x: str) -> str:
    return _title(_trim(x))


def clean_email(x: str) -> str:
    return _trim(f"lower({x})")


def clean_phone(x: str) -> str:
    return f"CASE WHEN lower({x}) = 'unknown' THEN NULL ELSE {x} END"


def clean_city(x: str) -> str:
    t = _trim(_title(x))
    return f"CASE WHEN lower({t}) = 'n/a' THEN NULL ELSE {t} END"


def clean_country(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN lower({t}) IN ('usa', 'u.s.a.', 'united states') THEN 'USA' "
        f"WHEN lower({t}) IN ('uk', 'united kingdom') THEN 'UK' "
        f"WHEN lower({t}) IN ('in', 'india') THEN 'India' ELSE {_title(t)} END"
    )


def clean_signup_date(x: str) -> str:
    return _date(x, [_ISO, _SLASH, _MON])


def clean_age(x: str) -> str:
    v = _int(x)
    return f"CASE WHEN {v} BETWEEN 0 AND 120 THEN {v} END"


def clean_product_name(x: str) -> str:
    return _trim(_title(x))


def clean_category(x: str) -> str:
    c = _trim(_title(x))
    rules = [("electronic", "Electronics"), ("cloth", "Clothing"), ("home", "Home & Kitchen"),
             ("kitchen", "Home & Kitchen"), ("book", "Books"), ("toy", "Toys"), ("sport", "Sports"),
             ("beauty", "Beauty"), ("grocery", "Grocery")]
    whens = " ".join(f"WHEN contains(lower({c}), '{n}') THEN '{label}'" for n, label in rules)
    return f"CASE {whens} ELSE {c} END"


def clean_product_price(x: str) -> str:
    s = f"regexp_replace({x}, '[$ \\t\\n\\x0B\\f\\r]', '', 'g')"
    return f"CASE WHEN lower({s}) IN ('n/a', '') THEN NULL ELSE {_double(s)} END"


def clean_stock_quantity(x: str) -> str:
    v = _int(x)
    return f"CASE WHEN lower({x}) = 'in stock' THEN NULL WHEN {v} < 0 THEN 0 ELSE {v} END"


def clean_order_date(x: str) -> str:
    return _date(x, [_ISO, _SLASH, _DOT])


def clean_status(x: str) -> str:
    return f"lower({_trim(x)})"


def clean_payment_method(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN lower({t}) IN ('cod', 'cash on delivery') THEN 'COD' "
        f"WHEN lower({t}) = 'credit card' THEN 'Credit Card' "
        f"WHEN lower({t}) = 'debit card' THEN 'Debit Card' "
        f"WHEN lower({t}) = 'paypal' THEN 'PayPal' WHEN lower({t}) = 'upi' THEN 'UPI' ELSE {t} END"
    )


def clean_shipping_city(x: str) -> str:
    c = _trim(_title(x))
    return f"CASE WHEN lower({c}) IN ('bangalore', 'bengaluru') THEN 'Bengaluru' ELSE {c} END"


def clean_unit_price(x: str) -> str:
    v = _double(x)
    return f"CASE WHEN lower({x}) IN ('n/a', '') THEN NULL WHEN {v} < 0 THEN NULL ELSE {v} END"


# -- Shared CTEs ---------------------------------------------------------------

_A = "ASC NULLS LAST"

DEDUPED_CTES = f"""
dc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name {_A}, email {_A},
      phone {_A}, city {_A}, country {_A}, signup_date {_A}, {_int('age')} {_A}, landed_at {_A},
      age {_A}) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
dp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name {_A}, category {_A},
      price {_A}, stock_quantity {_A}, landed_at {_A}) AS rn
    FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
do_ AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id {_A}, order_date {_A},
      status {_A}, payment_method {_A}, shipping_city {_A}, landed_at {_A}) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
di AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY order_id {_A}, product_id {_A},
      {_int('quantity')} {_A}, unit_price {_A}, landed_at {_A}, quantity {_A}) AS rn
    FROM raw_order_items WHERE order_item_id IS NOT NULL) WHERE rn = 1)"""

SILVER_CTES = DEDUPED_CTES + f""",
sc AS (
  SELECT customer_id, {clean_customer_name('customer_name')} AS customer_name,
    {clean_email('email')} AS email, {clean_phone('phone')} AS phone, {clean_city('city')} AS city,
    {clean_country('country')} AS country, {clean_signup_date('signup_date')} AS signup_date,
    {clean_age('age')} AS age, landed_at
  FROM dc),
sp AS (
  SELECT * FROM (
    SELECT product_id, {clean_product_name('product_name')} AS product_name,
      {clean_category('category')} AS category, {clean_product_price('price')} AS price,
      {clean_stock_quantity('stock_quantity')} AS stock_quantity, landed_at
    FROM dp) WHERE price > 0 AND category IS NOT NULL AND category <> ''),
so AS (
  SELECT customer_id, order_id, {clean_order_date('order_date')} AS order_date,
    {clean_status('status')} AS status, {clean_payment_method('payment_method')} AS payment_method,
    {clean_shipping_city('shipping_city')} AS shipping_city, landed_at
  FROM do_ WHERE customer_id IN (SELECT customer_id FROM sc)),
si AS (
  SELECT * FROM (
    SELECT product_id, order_id, order_item_id, {_int('quantity')} AS quantity,
      {clean_unit_price('unit_price')} AS unit_price, landed_at
    FROM di
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM so) AND product_id IN (SELECT product_id FROM sp))
  WHERE quantity > 0 AND unit_price IS NOT NULL),
sq AS (
  SELECT order_id AS record_id, customer_id AS related_id, 'invalid_customer_id' AS rejection_reason,
    'bronze_orders' AS source_table
  FROM raw_orders o WHERE NOT EXISTS (SELECT 1 FROM sc WHERE sc.customer_id = o.customer_id)
  UNION ALL
  SELECT order_item_id, order_id, 'invalid_order_id', 'bronze_order_items'
  FROM raw_order_items i WHERE i.order_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM so WHERE so.order_id = i.order_id)
  UNION ALL
  SELECT order_item_id, product_id, 'invalid_product_id', 'bronze_order_items'
  FROM raw_order_items i WHERE i.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM sp WHERE sp.product_id = i.product_id)),
lines AS (
  SELECT si.*, so.customer_id, so.order_date, so.status, so.payment_method, so.shipping_city,
    si.quantity * si.unit_price AS amount
  FROM si JOIN so USING (order_id)),
gd AS (
  SELECT order_date, count(DISTINCT order_id)::BIGINT AS total_orders,
    sum(quantity)::BIGINT AS total_items_sold, round(sum(amount), 2) AS total_revenue
  FROM lines WHERE order_date IS NOT NULL GROUP BY order_date),
gp AS (
  SELECT l.product_id, sp.product_name, sp.category, count(DISTINCT l.order_id)::BIGINT AS total_orders,
    sum(l.quantity)::BIGINT AS total_quantity_sold, round(sum(l.amount), 2) AS total_revenue
  FROM lines l JOIN sp USING (product_id) GROUP BY l.product_id, sp.product_name, sp.category),
gc AS (
  SELECT l.customer_id, sc.customer_name, sc.email, sc.city, sc.country,
    count(DISTINCT l.order_id)::BIGINT AS total_orders, sum(l.quantity)::BIGINT AS total_items_bought,
    round(sum(l.amount), 2) AS total_spent, min(l.order_date) AS first_order_date,
    max(l.order_date) AS last_order_date
  FROM lines l JOIN sc USING (customer_id)
  GROUP BY l.customer_id, sc.customer_name, sc.email, sc.city, sc.country)"""


def _with(body: str) -> str:
    return "WITH " + SILVER_CTES + "\n" + body


# -- Queries -------------------------------------------------------------------

SILVER_CUSTOMERS_SQL = _with("SELECT * FROM sc")
SILVER_PRODUCTS_SQL = _with("SELECT * FROM sp")
SILVER_ORDERS_SQL = _with("SELECT * FROM so")
SILVER_ORDER_ITEMS_SQL = _with("SELECT * FROM si")
SILVER_QUARANTINE_SQL = _with("SELECT * FROM sq")
QUARANTINE_ORDERS_SQL = _with("SELECT * FROM sq WHERE rejection_reason = 'invalid_customer_id'")
QUARANTINE_ITEMS_BY_ORDER_SQL = _with("SELECT * FROM sq WHERE rejection_reason = 'invalid_order_id'")
QUARANTINE_ITEMS_BY_PRODUCT_SQL = _with("SELECT * FROM sq WHERE rejection_reason = 'invalid_product_id'")
GOLD_DAILY_SALES_SQL = _with("SELECT * FROM gd")
GOLD_PRODUCT_SALES_SQL = _with("SELECT * FROM gp")
GOLD_CUSTOMER_SALES_SQL = _with("SELECT * FROM gc")

DEDUPE_ORDER_ITEMS_SQL = "WITH " + DEDUPED_CTES + """
SELECT order_item_id, order_id, product_id, quantity, unit_price, landed_at FROM di"""

ORDER_LINES_ENRICHED_SQL = _with("""
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.customer_id,
  l.order_date, l.status, l.payment_method, l.shipping_city, sp.product_name, sp.category,
  l.amount AS line_amount
FROM lines l JOIN sp USING (product_id)""")

UNSOLD_PRODUCTS_SQL = _with("""
SELECT product_id, product_name, category, price, stock_quantity FROM sp
WHERE product_id NOT IN (SELECT product_id FROM si)""")

INACTIVE_CUSTOMERS_SQL = _with("""
SELECT sc.customer_id, sc.customer_name, sc.email, sc.country, sc.signup_date,
  (SELECT count(*) FROM so WHERE so.customer_id = sc.customer_id)::BIGINT AS n_orders
FROM sc WHERE sc.customer_id NOT IN (SELECT customer_id FROM lines)""")

LANDING_DELAY_PROFILE_SQL = _with("""
SELECT (CAST(timezone('UTC', landed_at) AS DATE) - order_date)::INTEGER AS delay_days,
  count(*)::BIGINT AS n_lines, count(DISTINCT order_id)::BIGINT AS n_orders,
  sum(quantity)::BIGINT AS units, round(sum(amount), 2) AS revenue
FROM lines WHERE order_date IS NOT NULL GROUP BY 1""")

MONTHLY_SALES_SQL = _with("""
SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_id)::BIGINT AS total_orders,
  sum(quantity)::BIGINT AS total_items_sold, round(sum(amount), 2) AS total_revenue
FROM lines WHERE order_date IS NOT NULL GROUP BY 1""")

SALES_BY_CATEGORY_SQL = _with("""
SELECT sp.category, count(DISTINCT l.product_id)::BIGINT AS n_products,
  count(DISTINCT l.order_id)::BIGINT AS total_orders, sum(l.quantity)::BIGINT AS total_items_sold,
  round(sum(l.amount), 2) AS total_revenue
FROM lines l JOIN sp USING (product_id) GROUP BY sp.category""")


def _sales_by(attr: str) -> str:
    return _with(f"""
SELECT {attr}, count(DISTINCT order_id)::BIGINT AS total_orders, sum(quantity)::BIGINT AS total_items_sold,
  round(sum(amount), 2) AS total_revenue
FROM lines GROUP BY {attr}""")


SALES_BY_PAYMENT_METHOD_SQL = _sales_by("payment_method")
SALES_BY_STATUS_SQL = _sales_by("status")
SALES_BY_SHIPPING_CITY_SQL = _sales_by("shipping_city")

SALES_BY_COUNTRY_SQL = _with("""
SELECT sc.country, count(DISTINCT l.customer_id)::BIGINT AS n_customers,
  count(DISTINCT l.order_id)::BIGINT AS total_orders, sum(l.quantity)::BIGINT AS total_items_sold,
  round(sum(l.amount), 2) AS total_revenue
FROM lines l JOIN sc USING (customer_id) GROUP BY sc.country""")

TOP_PRODUCTS_BY_REVENUE_SQL = _with("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id ASC)::INTEGER AS rank,
    product_id, product_name, category, total_orders, total_quantity_sold, total_revenue
  FROM gp) WHERE rank <= 10""")

TOP_CUSTOMERS_BY_SPEND_SQL = _with("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id ASC)::INTEGER AS rank,
    customer_id, customer_name, total_orders, total_items_bought, total_spent, first_order_date,
    last_order_date
  FROM gc) WHERE rank <= 10""")

SIGNUP_MONTH_SALES_SQL = _with("""
SELECT date_trunc('month', sc.signup_date)::DATE AS signup_month, count(*)::BIGINT AS n_customers,
  count(gc.customer_id)::BIGINT AS n_buyers, coalesce(sum(gc.total_orders), 0)::BIGINT AS total_orders,
  coalesce(round(sum(gc.total_spent), 2), 0.0) AS total_spent
FROM sc LEFT JOIN gc USING (customer_id) GROUP BY 1""")

GOLD_RECONCILIATION_SQL = _with("""
SELECT
  (SELECT sum(quantity) FROM si)::BIGINT AS lines_units,
  (SELECT coalesce(sum(quantity), 0) FROM lines WHERE order_date IS NULL)::BIGINT AS undated_units,
  (SELECT sum(total_items_sold) FROM gd)::BIGINT AS daily_units,
  (SELECT sum(total_quantity_sold) FROM gp)::BIGINT AS product_units,
  (SELECT sum(total_items_bought) FROM gc)::BIGINT AS customer_units,
  (SELECT round(sum(quantity * unit_price), 2) FROM si) AS lines_revenue,
  (SELECT coalesce(round(sum(amount), 2), 0.0) FROM lines WHERE order_date IS NULL) AS undated_revenue,
  (SELECT round(sum(total_revenue), 2) FROM gd) AS daily_revenue,
  (SELECT round(sum(total_revenue), 2) FROM gp) AS product_revenue,
  (SELECT round(sum(total_spent), 2) FROM gc) AS customer_revenue""")

STAGE_ROW_COUNTS_SQL = _with("""
SELECT 'customers' AS entity, (SELECT count(*) FROM raw_customers)::BIGINT AS rows_in,
  (SELECT count(DISTINCT customer_id) FROM raw_customers)::BIGINT AS distinct_ids,
  (SELECT count(*) FROM sc)::BIGINT AS rows_out
UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products),
  (SELECT count(DISTINCT product_id) FROM raw_products), (SELECT count(*) FROM sp)
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders),
  (SELECT count(DISTINCT order_id) FROM raw_orders), (SELECT count(*) FROM so)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM raw_order_items),
  (SELECT count(DISTINCT order_item_id) FROM raw_order_items), (SELECT count(*) FROM si)""")

QUARANTINE_SUMMARY_SQL = _with("""
SELECT source_table, rejection_reason, count(*)::BIGINT AS n_rows,
  count(DISTINCT record_id)::BIGINT AS n_records, count(DISTINCT related_id)::BIGINT AS n_related,
  count(*) FILTER (WHERE related_id IS NULL)::BIGINT AS n_null_related
FROM sq GROUP BY source_table, rejection_reason""")

SHARED_EMAILS_SQL = _with("""
SELECT email, count(*)::BIGINT AS n_customers, list_sort(list(customer_id)) AS customer_ids
FROM sc WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) >= 2""")

PRODUCT_REJECTION_CASCADE_SQL = _with("""
SELECT q.related_id AS product_id, count(*)::BIGINT AS n_lines,
  CASE WHEN d.product_id IS NULL THEN 'absent'
       WHEN coalesce(d.price > 0, false) = false THEN 'bad_price'
       ELSE 'no_category' END AS cause
FROM sq q LEFT JOIN (
  SELECT product_id, """ + clean_product_price("price") + """ AS price FROM dp) d
  ON d.product_id = q.related_id
WHERE q.rejection_reason = 'invalid_product_id'
GROUP BY q.related_id, d.product_id, d.price""")


def _values(table: str, raw: str, out: str, expr: str, keeps: str | None = None) -> str:
    extra = f", {keeps} AS keeps_row" if keeps else ""
    return f"""
SELECT {raw} AS raw_{raw}, {expr} AS {out}{extra}, count(*)::BIGINT AS n_rows
FROM {table} GROUP BY {raw}"""


AGE_VALUES_SQL = _values("raw_customers", "age", "age", clean_age("age"))
COUNTRY_VALUES_SQL = _values("raw_customers", "country", "country", clean_country("country"))
CITY_VALUES_SQL = _values("raw_customers", "city", "city", clean_city("city"))
CUSTOMER_NAME_VALUES_SQL = _values("raw_customers", "customer_name", "customer_name",
                                   clean_customer_name("customer_name"))
EMAIL_VALUES_SQL = _values("raw_customers", "email", "email", clean_email("email"))
PHONE_VALUES_SQL = _values("raw_customers", "phone", "phone", clean_phone("phone"))
SIGNUP_DATE_VALUES_SQL = _values("raw_customers", "signup_date", "signup_date",
                                 clean_signup_date("signup_date"))
PRODUCT_NAME_VALUES_SQL = _values("raw_products", "product_name", "product_name",
                                  clean_product_name("product_name"))
CATEGORY_VALUES_SQL = _values(
    "raw_products", "category", "category", clean_category("category"),
    keeps=f"coalesce(({clean_category('category')}) <> '', false)")
PRODUCT_PRICE_VALUES_SQL = _values(
    "raw_products", "price", "price", clean_product_price("price"),
    keeps=f"coalesce(({clean_product_price('price')}) > 0, false)")
STOCK_QUANTITY_VALUES_SQL = _values("raw_products", "stock_quantity", "stock_quantity",
                                    clean_stock_quantity("stock_quantity"))
ORDER_DATE_VALUES_SQL = _values("raw_orders", "order_date", "order_date", clean_order_date("order_date"))
STATUS_VALUES_SQL = _values("raw_orders", "status", "status", clean_status("status"))
PAYMENT_METHOD_VALUES_SQL = _values("raw_orders", "payment_method", "payment_method",
                                    clean_payment_method("payment_method"))
SHIPPING_CITY_VALUES_SQL = _values("raw_orders", "shipping_city", "shipping_city",
                                   clean_shipping_city("shipping_city"))
UNIT_PRICE_VALUES_SQL = _values(
    "raw_order_items", "unit_price", "unit_price", clean_unit_price("unit_price"),
    keeps=f"({clean_unit_price('unit_price')}) IS NOT NULL")

_TEXT_COLUMNS = {
    "raw_customers": ["customer_id", "customer_name", "email", "phone", "city", "country",
                      "signup_date", "age"],
    "raw_products": ["product_id", "product_name", "category", "price", "stock_quantity"],
    "raw_orders": ["order_id", "customer_id", "order_date", "status", "payment_method", "shipping_city"],
    "raw_order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
}

CONFLICTING_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {cols[0]} AS record_id, count(*)::BIGINT AS n_rows,
  count(DISTINCT row({', '.join(cols[1:])}))::BIGINT AS n_versions,
  count(DISTINCT landed_at)::BIGINT AS n_files, count(DISTINCT row({', '.join(cols[1:])})) > 1 AS conflicting
FROM {t} WHERE {cols[0]} IS NOT NULL GROUP BY {cols[0]} HAVING count(*) >= 2"""
    for t, cols in _TEXT_COLUMNS.items()
)

# Unicode white space: the White_Space property.
_UWS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
  count(*) FILTER (WHERE {c} = '')::BIGINT AS n_empty,
  count(*) FILTER (WHERE regexp_full_match({c}, '{_UWS}+'))::BIGINT AS n_blank,
  count(*) FILTER (WHERE regexp_matches({c}, '^{_UWS}|{_UWS}$'))::BIGINT AS n_padded,
  count(DISTINCT {c})::BIGINT AS n_distinct
FROM {t}"""
    for t, cols in _TEXT_COLUMNS.items()
    for c in cols
)


def _fate(table: str, key: str, order: str, reasons: str, cols: list[str], extra: str = "",
          joins: str = "") -> str:
    collist = ", ".join(f"r.{c}" for c in cols)
    return f"""WITH {SILVER_CTES[1:]},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM {table})
SELECT {collist}, CASE WHEN r.{key} IS NULL THEN 'null_id' WHEN r.rn > 1 THEN 'not_survivor'
  {reasons} ELSE 'kept' END AS fate{extra}
FROM ranked r {joins}"""


CUSTOMER_FATE_SQL = _fate(
    "raw_customers", "customer_id",
    f"customer_name {_A}, email {_A}, phone {_A}, city {_A}, country {_A}, signup_date {_A}, "
    f"{_int('age')} {_A}, landed_at {_A}, age {_A}",
    "", ["customer_id", "customer_name", "email", "phone", "city", "country", "signup_date", "age",
         "landed_at"])

PRODUCT_FATE_SQL = _fate(
    "raw_products", "product_id",
    f"product_name {_A}, category {_A}, price {_A}, stock_quantity {_A}, landed_at {_A}",
    f"WHEN NOT coalesce(({clean_product_price('r.price')}) > 0, false) THEN 'bad_price' "
    f"WHEN NOT coalesce(({clean_category('r.category')}) <> '', false) THEN 'no_category'",
    ["product_id", "product_name", "category", "price", "stock_quantity", "landed_at"])

ORDER_FATE_SQL = _fate(
    "raw_orders", "order_id",
    f"customer_id {_A}, order_date {_A}, status {_A}, payment_method {_A}, shipping_city {_A}, "
    f"landed_at {_A}",
    "WHEN r.customer_id IS NULL OR r.customer_id NOT IN (SELECT customer_id FROM sc) "
    "THEN 'unknown_customer'",
    ["order_id", "customer_id", "order_date", "status", "payment_method", "shipping_city",
     "landed_at"],
    extra=f", ({clean_order_date('r.order_date')}) IS NOT NULL AS dated")

ITEM_FATE_SQL = _fate(
    "raw_order_items", "order_item_id",
    f"order_id {_A}, product_id {_A}, {_int('quantity')} {_A}, unit_price {_A}, landed_at {_A}, "
    f"quantity {_A}",
    "WHEN r.order_id IS NULL THEN 'missing_order' WHEN r.product_id IS NULL THEN 'missing_product' "
    "WHEN r.order_id NOT IN (SELECT order_id FROM so) THEN 'unknown_order' "
    "WHEN r.product_id NOT IN (SELECT product_id FROM sp) THEN 'unknown_product' "
    f"WHEN NOT coalesce(({_int('r.quantity')}) > 0, false) THEN 'bad_quantity' "
    f"WHEN ({clean_unit_price('r.unit_price')}) IS NULL THEN 'bad_unit_price'",
    ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "landed_at"])

SILVER_TRANSFORM_SQL = _with("""
SELECT 'silver_customers' AS table_name, (SELECT count(*) FROM sc)::BIGINT AS n_rows
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM sp)::BIGINT
UNION ALL SELECT 'silver_orders', (SELECT count(*) FROM so)::BIGINT
UNION ALL SELECT 'silver_order_items', (SELECT count(*) FROM si)::BIGINT
UNION ALL SELECT 'silver_quarantine', (SELECT count(*) FROM sq)::BIGINT""")

FULL_REFRESH_SQL = _with("""
SELECT 'bronze_customers' AS table_name, (SELECT count(*) FROM raw_customers)::BIGINT AS n_rows
UNION ALL SELECT 'bronze_products', (SELECT count(*) FROM raw_products)::BIGINT
UNION ALL SELECT 'bronze_orders', (SELECT count(*) FROM raw_orders)::BIGINT
UNION ALL SELECT 'bronze_order_items', (SELECT count(*) FROM raw_order_items)::BIGINT
UNION ALL SELECT 'silver_customers', (SELECT count(*) FROM sc)::BIGINT
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM sp)::BIGINT
UNION ALL SELECT 'silver_orders', (SELECT count(*) FROM so)::BIGINT
UNION ALL SELECT 'silver_order_items', (SELECT count(*) FROM si)::BIGINT
UNION ALL SELECT 'silver_quarantine', (SELECT count(*) FROM sq)::BIGINT
UNION ALL SELECT 'gold_daily_sales', (SELECT count(*) FROM gd)::BIGINT
UNION ALL SELECT 'gold_product_sales', (SELECT count(*) FROM gp)::BIGINT
UNION ALL SELECT 'gold_customer_sales', (SELECT count(*) FROM gc)::BIGINT""")
