"""Statements, for DuckDB over the raw logs registered as views under their table names, of
what the jobs return. They are written independently of the Spark code and serve as its
test: each constant is named for the job whose result it states.

The order-line statement re-reads payloads the same way the Spark job does: Python literal
words become JSON outside quoted strings, single-quoted strings become JSON strings, trailing
commas are dropped, and the text must be a JSON array of objects.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-05-01 00:00:00'"
RATE = 1.3

# Tokens of a payload: quoted strings, letter runs, other runs, a lone unclosed quote.
_TOKENS = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[A-Za-z_]+|[^'"A-Za-z_]+|['"]"""


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def event_time(col: str) -> str:
    head = f"array_to_string(string_split({col}, ' ')[1:2], ' ')"
    shape = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
    return f"(CASE WHEN regexp_matches({head}, {_lit(shape)}) THEN TRY_CAST({head} AS TIMESTAMP) END)"


def _json_token(t: str) -> str:
    single_to_double = (
        "'\"' || array_to_string(list_transform(regexp_extract_all(substr(" + t + ", 2, length(" + t + ") - 2), "
        + _lit(r"(?s)\\.|\"|[^\\\"]+") + "), lambda x: CASE WHEN x = " + _lit("\\'") + " THEN " + _lit("'")
        + " WHEN x = " + _lit('"') + " THEN " + _lit('\\"') + " ELSE x END), '') || '\"'"
    )
    return (
        f"CASE WHEN length({t}) >= 2 AND {t}[1] = '''' THEN {single_to_double} "
        f"WHEN {t}[1] = '''' OR {t}[1] = '\"' THEN {t} "
        f"WHEN {t} = 'None' THEN 'null' WHEN {t} = 'True' THEN 'true' WHEN {t} = 'False' THEN 'false' "
        f"ELSE regexp_replace({t}, {_lit(r',(\s*[\]}])')}, '\\1', 'g') END"
    )


def _pick(own: str, twin: str, numeric: bool) -> str:
    zero = f"{own} = '0'" + (f" OR TRY_CAST({own} AS DOUBLE) = 0" if numeric else "")
    return f"(CASE WHEN ({own} IS NULL OR coalesce({zero}, false)) AND {twin} IS NOT NULL THEN {twin} ELSE {own} END)"


def parsed_orders_cte() -> str:
    """``parsed``: order_completed rows with a payload, their event time, the rewritten JSON and
    whether it is readable."""
    rewrite = f"trim(array_to_string(list_transform(regexp_extract_all(products, {_lit(_TOKENS)}), lambda t: {_json_token('t')}), ''))"
    return f"""
rewritten AS (
  SELECT id AS order_id, products, received_at, {event_time('original_timestamp')} AS event_time,
         {rewrite} AS j
  FROM order_completed WHERE products IS NOT NULL
),
parsed AS (
  SELECT *, coalesce(json_valid(j), false)
            AND (CASE WHEN coalesce(json_valid(j), false) THEN json_type(j::JSON) = 'ARRAY' ELSE false END)
            AND (CASE WHEN coalesce(json_valid(j), false) AND json_type(j::JSON) = 'ARRAY'
                      THEN coalesce(list_bool_and(list_transform(json_extract(j::JSON, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
                      ELSE false END) AS readable
  FROM rewritten
)"""


def order_lines_cte(orders_where: str = "TRUE", views_where: str = "TRUE", backfill: bool = True) -> str:
    """``lines``: repaired order lines. Orders and the views behind the brand lookup can be
    restricted (a trailing window)."""
    def f(k: str) -> str:
        return f"json_extract_string(e, '$.{k}')"

    qty = f"TRY_CAST({_pick(f('quantity'), f('item_quantity'), True)} AS DOUBLE)"
    dec = f"TRY_CAST({_pick(f('product_id'), f('item_id'), True)} AS DECIMAL(38,18))"
    own_cat = f"(CASE WHEN {f('category')} IS NULL OR {f('category')} = '0' THEN NULL ELSE {f('category')} END)"
    lookup = f"""
views_c AS (
  SELECT id, f0_ AS product_id, brand, category, received_at, {event_time('original_timestamp')} AS event_time
  FROM product_viewed
),
lookup AS (
  SELECT brand, category FROM (
    SELECT brand, category, row_number() OVER (PARTITION BY brand ORDER BY received_at DESC, id DESC, category DESC NULLS LAST) AS rn
    FROM views_c WHERE brand IS NOT NULL AND ({views_where})
  ) WHERE rn = 1
),"""
    category = "coalesce(l.own_category, k.category, 'not set')" if backfill else "l.own_category"
    join = "LEFT JOIN lookup k ON k.brand = l.brand" if backfill else ""
    return f"""{parsed_orders_cte()},{lookup}
raw_lines AS (
  SELECT order_id, event_time, unnest(json_extract(j::JSON, '$[*]')) AS e
  FROM parsed WHERE readable AND ({orders_where})
),
repaired AS (
  SELECT order_id, event_time,
         CASE WHEN {dec} = floor({dec}) THEN TRY_CAST({dec} AS BIGINT) END AS product_id,
         {_pick(f('brand'), f('item_brand'), False)} AS brand,
         {_pick(f('name'), f('item_name'), False)} AS name,
         {own_cat} AS own_category,
         coalesce(TRY_CAST({_pick(f('price'), f('item_price'), True)} AS DOUBLE), 0.0) AS price,
         CASE WHEN {qty} IS NULL OR {qty} = 0 THEN 1.0 ELSE {qty} END AS quantity
  FROM raw_lines
),
lines AS (
  SELECT l.order_id, l.event_time, l.product_id, l.brand, l.name, {category} AS category, l.price, l.quantity
  FROM repaired l {join}
)"""


def with_lines(body: str, **kw) -> str:
    return f"WITH {order_lines_cte(**kw)}\n{body}"


# ---- logs -------------------------------------------------------------------------------

CONFORMED_PRODUCT_VIEWS_SQL = f"""
SELECT id, f0_ AS product_id, brand, category, name, price, {event_time('original_timestamp')} AS event_time, received_at
FROM product_viewed"""

CONFORMED_CART_ADDS_SQL = f"""
SELECT id, product_id, brand, category, name, price, quantity, {event_time('original_timestamp')} AS event_time, received_at
FROM adds_to_cart"""

CONFORMED_WISHLIST_ADDS_SQL = f"""
SELECT id, product_id, brand, category, price, {event_time('original_timestamp')} AS event_time, received_at
FROM adds_to_wishlist"""

CONFORMED_WISHLIST_TO_CART_SQL = "SELECT f0_ AS product_id, brand, category, price FROM wishlist_to_cart"

COMPLETED_ORDER_LINES_SQL = with_lines("SELECT * FROM lines")

REJECTED_ORDER_PAYLOADS_SQL = f"WITH {parsed_orders_cte()}\nSELECT order_id, products, received_at FROM parsed WHERE NOT readable"

BRAND_CATEGORY_LOOKUP_SQL = """
SELECT brand, category FROM (
  SELECT brand, category, row_number() OVER (PARTITION BY brand ORDER BY received_at DESC, id DESC, category DESC NULLS LAST) AS rn
  FROM product_viewed WHERE brand IS NOT NULL
) WHERE rn = 1"""

_STORED = {
    "product_viewed": [("id", "string"), ("f0_", "bigint"), ("brand", "string"), ("category", "string"),
                       ("name", "string"), ("event", "string"), ("event_text", "string"), ("price", "double"),
                       ("original_timestamp", "string"), ("timestamp", "string"), ("received_at", "timestamp")],
    "adds_to_cart": [("id", "string"), ("product_id", "bigint"), ("brand", "string"), ("category", "string"),
                     ("name", "string"), ("price", "double"), ("quantity", "double"),
                     ("original_timestamp", "string"), ("timestamp", "string"), ("received_at", "timestamp")],
    "adds_to_wishlist": [("id", "string"), ("product_id", "bigint"), ("brand", "string"), ("category", "string"),
                         ("price", "double"), ("original_timestamp", "string"), ("timestamp", "string"),
                         ("received_at", "timestamp")],
    "wishlist_to_cart": [("f0_", "bigint"), ("brand", "string"), ("category", "string"), ("price", "double")],
    "order_completed": [("id", "string"), ("products", "string"), ("original_timestamp", "string"),
                        ("timestamp", "string"), ("received_at", "timestamp")],
}

LOG_COLUMN_PROFILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, count(*)::BIGINT AS row_count, count({c})::BIGINT AS non_null FROM {t}"
    for t, cols in _STORED.items() for c, ty in cols
)

VIEW_BRAND_FREQUENCIES_SQL = "SELECT brand, count(*)::BIGINT AS views FROM product_viewed WHERE brand IS NOT NULL GROUP BY brand"

DISTINCT_VIEW_BRANDS_SQL = "SELECT count(DISTINCT brand)::BIGINT AS brands FROM product_viewed"


def age_days(ts: str, as_of: str = AS_OF) -> str:
    return f"CAST(floor((epoch_us({as_of}) - epoch_us({ts})) / 86400000000.0) AS BIGINT)"


def weight(ts: str, as_of: str = AS_OF, rate: float = RATE) -> str:
    a = age_days(ts, as_of)
    return (f"(CASE WHEN {a} = 0 THEN 1.0 WHEN {a} > 0 THEN "
            f"(CASE WHEN ln({rate} * {a}) <> 0 THEN 1.0 / ln({rate} * {a}) END) END)")


VIEW_RECENCY_WEIGHTS_SQL = f"""
SELECT id, event_time, {age_days('event_time')} AS age_days, {weight('event_time')} AS recency_weight
FROM (SELECT id, {event_time('original_timestamp')} AS event_time FROM product_viewed)"""

# ---- per-key totals ---------------------------------------------------------------------

_VIEW_KEY = {"product_id": "f0_", "brand": "brand", "category": "category"}


def clicks_sql(key: str, where: str = "TRUE") -> str:
    col = _VIEW_KEY[key]
    return (f"SELECT {col} AS {key}, count(*)::BIGINT AS clicks FROM "
            f"(SELECT *, {event_time('original_timestamp')} AS event_time FROM product_viewed) "
            f"WHERE {col} IS NOT NULL AND ({where}) GROUP BY 1")


def purchases_sql(key: str) -> str:
    return (f"SELECT {key}, coalesce(sum(price), 0.0) AS price, coalesce(sum(quantity), 0.0) AS no_of_purchases, "
            f"count(*)::BIGINT AS no_of_unique_purchases FROM lines WHERE {key} IS NOT NULL GROUP BY 1")


def moves_sql(key: str) -> str:
    col = _VIEW_KEY[key]
    return (f"SELECT {col} AS {key}, coalesce(sum(price), 0.0) AS price, count(*)::BIGINT AS adds_to_cart_from_wishlist "
            f"FROM wishlist_to_cart WHERE {col} IS NOT NULL GROUP BY 1")


def cart_sql(key: str, where: str = "TRUE") -> str:
    return (f"SELECT {key}, coalesce(sum(price), 0.0) AS price, coalesce(sum(quantity), 0.0) AS quantity, "
            f"count(*)::BIGINT AS no_of_adds_to_cart FROM "
            f"(SELECT *, {event_time('original_timestamp')} AS event_time FROM adds_to_cart) "
            f"WHERE {key} IS NOT NULL AND ({where}) GROUP BY 1")


def wishlist_sql(key: str, where: str = "TRUE") -> str:
    return (f"SELECT {key}, coalesce(sum(price), 0.0) AS price, count(*)::BIGINT AS no_of_adds_to_wishlist FROM "
            f"(SELECT *, {event_time('original_timestamp')} AS event_time FROM adds_to_wishlist) "
            f"WHERE {key} IS NOT NULL AND ({where}) GROUP BY 1")


def signals_sql(key: str) -> str:
    """``signals`` CTE body: the four all-time signals, inner-joined on the key."""
    return with_lines(f""", c AS ({clicks_sql(key)}), p AS ({purchases_sql(key)}), w AS ({moves_sql(key)}), a AS ({cart_sql(key)}),
signals AS (
  SELECT c.{key}, c.clicks, p.no_of_purchases, p.no_of_unique_purchases, w.adds_to_cart_from_wishlist, a.no_of_adds_to_cart
  FROM c JOIN p ON p.{key} = c.{key} JOIN w ON w.{key} = c.{key} JOIN a ON a.{key} = c.{key}
)""")


def _signals_query(key: str, select: str) -> str:
    return signals_sql(key) + "\n" + select


PRODUCT_CLICK_COUNTS_SQL = clicks_sql("product_id")
BRAND_CLICK_COUNTS_SQL = clicks_sql("brand")
CATEGORY_CLICK_COUNTS_SQL = clicks_sql("category")
PRODUCT_PURCHASE_TOTALS_SQL = with_lines(purchases_sql("product_id"))
BRAND_PURCHASE_TOTALS_SQL = with_lines(purchases_sql("brand"))
CATEGORY_PURCHASE_TOTALS_SQL = with_lines(purchases_sql("category"))
PRODUCT_WISHLIST_TO_CART_TOTALS_SQL = moves_sql("product_id")
BRAND_WISHLIST_TO_CART_TOTALS_SQL = moves_sql("brand")
CATEGORY_WISHLIST_TO_CART_TOTALS_SQL = moves_sql("category")
PRODUCT_CART_TOTALS_SQL = cart_sql("product_id")
BRAND_CART_TOTALS_SQL = cart_sql("brand")
CATEGORY_CART_TOTALS_SQL = cart_sql("category")
BRAND_WISHLIST_ADD_TOTALS_SQL = wishlist_sql("brand")
CATEGORY_WISHLIST_ADD_TOTALS_SQL = wishlist_sql("category")
PRODUCT_SIGNALS_SQL = _signals_query("product_id", "SELECT * FROM signals")
BRAND_SIGNALS_SQL = _signals_query("brand", "SELECT * FROM signals")
CATEGORY_SIGNALS_SQL = _signals_query("category", "SELECT * FROM signals")
BRAND_SIGNAL_LOOKUP_SQL = _signals_query("brand", """
SELECT * FROM signals WHERE brand = (
  SELECT brand FROM product_viewed WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand ASC LIMIT 1
)""")

# ---- profiles of brand signals -----------------------------------------------------------

_SIG = ["clicks", "no_of_purchases", "no_of_unique_purchases", "adds_to_cart_from_wishlist", "no_of_adds_to_cart"]


def _corr_sql() -> str:
    stats = ", ".join(
        [f"stddev_samp({a}) AS sd_{a}" for a in _SIG]
        + [f"covar_samp({a}, {b}) AS cv_{a}__{b}" for a in _SIG for b in _SIG]
    )
    parts = []
    for a in _SIG:
        for b in _SIG:
            if a == b:
                expr = f"CASE WHEN sd_{a} > 0 THEN 1.0 END"
            else:
                lo, hi = sorted([a, b], key=_SIG.index)
                expr = f"CASE WHEN sd_{a} > 0 AND sd_{b} > 0 THEN cv_{lo}__{hi} / (sd_{a} * sd_{b}) END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {expr} AS corr FROM st")
    return _signals_query("brand", f", st AS (SELECT {stats} FROM signals)\n" + "\nUNION ALL\n".join(parts)).replace(
        ")\n, st AS", "), st AS")


def scaled_sql(cols: list[str], source: str = "signals") -> str:
    stats = ", ".join(f"min({c})::DOUBLE AS mn_{c}, max({c})::DOUBLE AS mx_{c}" for c in cols)
    scaled = ", ".join(f"CASE WHEN mx_{c} > mn_{c} THEN ({c}::DOUBLE - mn_{c}) / (mx_{c} - mn_{c}) END AS {c}" for c in cols)
    return f"SELECT s.* EXCLUDE ({', '.join(cols)}), {scaled} FROM {source} s, (SELECT {stats} FROM {source}) st"


def _hist_sql() -> str:
    cols = ["clicks", "adds_to_cart_from_wishlist", "no_of_adds_to_cart", "no_of_unique_purchases"]
    def b(c: str) -> str:
        return f"CAST(least(floor({c} * 10) + 1, 10) AS INTEGER)"

    parts = []
    for i, a in enumerate(cols):
        for c in cols[i:]:
            parts.append(
                f"SELECT '{a}' AS signal_a, '{c}' AS signal_b, {b(a)} AS bin_a, {b(c)} AS bin_b, count(*)::BIGINT AS brands "
                f"FROM scaled WHERE {a} IS NOT NULL AND {c} IS NOT NULL GROUP BY 3, 4"
            )
    return _signals_query("brand", "") .rstrip() + f", scaled AS ({scaled_sql(cols)})\n" + "\nUNION ALL\n".join(parts)


SIGNAL_CORRELATIONS_SQL = _corr_sql()
SIGNAL_PAIR_HISTOGRAMS_SQL = _hist_sql()

# ---- scores -----------------------------------------------------------------------------


def _weights(imp: tuple[float, float, float], w_purchase: float) -> tuple[float, float, float, float]:
    rest = 1.0 - w_purchase
    return w_purchase, imp[0] * rest, imp[1] * rest, imp[2] * rest


def score_sql(key: str, purchases: str, clicks: str, wishlist: str, cart: str, weights, source: str = "signals") -> str:
    wp, wc, ww, wa = weights
    total = wp + wc + ww + wa
    cols = [clicks, wishlist, cart, purchases]
    return (f"SELECT {key}, {clicks}, {wishlist}, {cart}, {purchases}, "
            f"({wp!r} * {purchases} + {wc!r} * {clicks} + {ww!r} * {wishlist} + {wa!r} * {cart}) / {total!r} AS popularity_score "
            f"FROM ({scaled_sql(cols, source)})")


_FIXED = _weights((0.2, 0.5, 0.3), 0.35)
_BRAND = _weights((0.2, 0.5, 0.3), 0.5)
_ADAPTIVE = _weights((0.1, 0.6, 0.3), 0.6 - 0.15)


def _all_time_score(key: str, weights) -> str:
    return _signals_query(key, score_sql(key, "no_of_purchases", "clicks", "adds_to_cart_from_wishlist", "no_of_adds_to_cart", weights))


PRODUCT_POPULARITY_FIXED_WEIGHTS_SQL = _all_time_score("product_id", _FIXED)
PRODUCT_POPULARITY_ADAPTIVE_WEIGHTS_SQL = _all_time_score("product_id", _ADAPTIVE)
BRAND_POPULARITY_FIXED_WEIGHTS_SQL = _all_time_score("brand", _BRAND)
CATEGORY_POPULARITY_FIXED_WEIGHTS_SQL = _all_time_score("category", _FIXED)

RESCALED_BRAND_POPULARITY_SQL = _signals_query("brand", f""", scores AS ({score_sql('brand', 'no_of_purchases', 'clicks', 'adds_to_cart_from_wishlist', 'no_of_adds_to_cart', _BRAND)})
SELECT brand, CASE WHEN popularity_score IS NULL THEN NULL WHEN hi > lo THEN (popularity_score - lo) / (hi - lo) ELSE 0.0 END AS popularity_score
FROM scores, (SELECT min(popularity_score) AS lo, max(popularity_score) AS hi FROM scores)""").replace(")\n, scores AS", "), scores AS")

PRODUCT_POPULARITY_ALL_KEYS_SQL = with_lines(f""", c AS ({clicks_sql('product_id')}), p AS ({purchases_sql('product_id')}),
w AS ({moves_sql('product_id')}), a AS ({cart_sql('product_id')}),
k AS (SELECT product_id FROM c UNION SELECT product_id FROM p UNION SELECT product_id FROM w UNION SELECT product_id FROM a),
signals AS (
  SELECT k.product_id, coalesce(c.clicks, 0) AS clicks, coalesce(p.no_of_purchases, 0) AS no_of_purchases,
         coalesce(w.adds_to_cart_from_wishlist, 0) AS adds_to_cart_from_wishlist, coalesce(a.no_of_adds_to_cart, 0) AS no_of_adds_to_cart
  FROM k LEFT JOIN c USING (product_id) LEFT JOIN p USING (product_id) LEFT JOIN w USING (product_id) LEFT JOIN a USING (product_id)
)
{score_sql('product_id', 'no_of_purchases', 'clicks', 'adds_to_cart_from_wishlist', 'no_of_adds_to_cart', _FIXED)}""")


def _text6(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(38,6)) AS VARCHAR)"


PRODUCT_SERVING_ROWS_SQL = _signals_query("product_id", f""", scores AS ({score_sql('product_id', 'no_of_purchases', 'clicks', 'adds_to_cart_from_wishlist', 'no_of_adds_to_cart', _FIXED)}),
u AS (SELECT product_id, no_of_unique_purchases FROM ({scaled_sql(['no_of_unique_purchases'])}))
SELECT CAST(scores.product_id AS VARCHAR) AS product_id, {_text6('clicks')} AS clicks, {_text6('no_of_purchases')} AS no_of_purchases,
       {_text6('u.no_of_unique_purchases')} AS no_of_unique_purchases, {_text6('adds_to_cart_from_wishlist')} AS adds_to_cart_from_wishlist,
       {_text6('no_of_adds_to_cart')} AS no_of_adds_to_cart, {_text6('popularity_score')} AS popularity_score
FROM scores JOIN u ON u.product_id = scores.product_id""").replace(")\n, scores AS", "), scores AS")

PRODUCT_TRAINING_TABLE_SQL = _signals_query("product_id", f"""
SELECT product_id, clicks, adds_to_cart_from_wishlist, no_of_adds_to_cart, no_of_unique_purchases
FROM ({scaled_sql(['clicks', 'adds_to_cart_from_wishlist', 'no_of_adds_to_cart', 'no_of_unique_purchases'])})
WHERE clicks IS NOT NULL AND adds_to_cart_from_wishlist IS NOT NULL AND no_of_adds_to_cart IS NOT NULL AND no_of_unique_purchases IS NOT NULL""")

# ---- trailing windows -------------------------------------------------------------------


def in_window(days: int | None = None, months: int | None = None, as_of: str = AS_OF) -> str:
    step = f"INTERVAL {days} DAY" if days is not None else f"INTERVAL {months} MONTH"
    return f"(event_time IS NOT NULL AND CAST(event_time AS DATE) > CAST(CAST({as_of} AS DATE) - {step} AS DATE))"


def window_signals_sql(key: str, days: int | None = None, months: int | None = None, as_of: str = AS_OF) -> str:
    w = in_window(days, months, as_of)
    return with_lines(f""", c AS ({clicks_sql(key, w)}), p AS ({purchases_sql(key)}), wl AS ({wishlist_sql(key, w)}), a AS ({cart_sql(key, w)}),
signals AS (
  SELECT c.{key}, c.clicks, p.no_of_purchases, p.no_of_unique_purchases, wl.no_of_adds_to_wishlist, a.no_of_adds_to_cart
  FROM c JOIN p ON p.{key} = c.{key} JOIN wl ON wl.{key} = c.{key} JOIN a ON a.{key} = c.{key}
)""", orders_where=w, views_where=w)


def _window_score(key: str, days=None, months=None, as_of: str = AS_OF) -> str:
    return window_signals_sql(key, days, months, as_of) + "\n" + score_sql(
        key, "no_of_purchases", "clicks", "no_of_adds_to_wishlist", "no_of_adds_to_cart", _FIXED)


BRAND_SIGNALS_14_DAYS_SQL = window_signals_sql("brand", days=14) + "\nSELECT * FROM signals"
BRAND_SIGNALS_1_MONTH_SQL = window_signals_sql("brand", months=1) + "\nSELECT * FROM signals"
BRAND_POPULARITY_14_DAYS_FIXED_WEIGHTS_SQL = _window_score("brand", days=14)
BRAND_POPULARITY_1_MONTH_FIXED_WEIGHTS_SQL = _window_score("brand", months=1)
PRODUCT_POPULARITY_14_DAYS_FIXED_WEIGHTS_SQL = _window_score("product_id", days=14)
PRODUCT_POPULARITY_1_MONTH_FIXED_WEIGHTS_SQL = _window_score("product_id", months=1)
CATEGORY_SIGNALS_14_DAYS_SQL = window_signals_sql("category", days=14) + "\nSELECT * FROM signals"

_EARLIER = "TIMESTAMP '2025-04-17 00:00:00'"
UPSERT_BRAND_SCORES_SQL = f"""
WITH new_run AS ({_window_score('brand', days=14)}),
old_run AS ({_window_score('brand', days=14, as_of=_EARLIER)})
SELECT brand, {AS_OF} AS as_of, clicks, no_of_adds_to_wishlist, no_of_adds_to_cart, no_of_purchases, popularity_score FROM new_run
UNION ALL
SELECT brand, {_EARLIER} AS as_of, clicks, no_of_adds_to_wishlist, no_of_adds_to_cart, no_of_purchases, popularity_score FROM old_run
WHERE brand NOT IN (SELECT brand FROM new_run)"""

# ---- recency weights --------------------------------------------------------------------


def weighted_sql(table: str, key: str, count_name: str, weighted_name: str, key_col: str | None = None) -> str:
    col = key_col or key
    return (f"SELECT {col} AS {key}, count(*)::BIGINT AS {count_name}, count(*) * coalesce(sum(w), 0.0) AS {weighted_name} FROM "
            f"(SELECT *, {weight(event_time('original_timestamp'))} AS w FROM {table}) WHERE {col} IS NOT NULL GROUP BY 1")


def weighted_lines_sql(key: str) -> str:
    return (f"SELECT {key}, count(*)::BIGINT AS no_of_unique_purchases, count(*) * coalesce(sum(w), 0.0) AS weighted_unique_purchases, "
            f"coalesce(sum(quantity), 0.0) * coalesce(sum(w), 0.0) AS weighted_purchases "
            f"FROM (SELECT *, {weight('event_time')} AS w FROM lines) WHERE {key} IS NOT NULL GROUP BY 1")


def weighted_signals_sql(key: str) -> str:
    vk = _VIEW_KEY[key]
    return with_lines(f""", c AS ({weighted_sql('product_viewed', key, 'clicks', 'weighted_clicks', vk)}),
wl AS ({weighted_sql('adds_to_wishlist', key, 'n', 'weighted_adds_to_wishlist')}),
a AS ({weighted_sql('adds_to_cart', key, 'n', 'weighted_adds_to_cart')}),
p AS ({weighted_lines_sql(key)}),
signals AS (
  SELECT c.{key}, c.weighted_clicks, wl.weighted_adds_to_wishlist, a.weighted_adds_to_cart, p.weighted_unique_purchases, p.weighted_purchases
  FROM c JOIN wl ON wl.{key} = c.{key} JOIN a ON a.{key} = c.{key} JOIN p ON p.{key} = c.{key}
)""")


BRAND_WEIGHTED_SIGNALS_SQL = weighted_signals_sql("brand") + "\nSELECT * FROM signals"
CATEGORY_WEIGHTED_CLICKS_SQL = weighted_sql("product_viewed", "category", "clicks", "weighted_clicks")
CATEGORY_WEIGHTED_WISHLIST_ADDS_SQL = weighted_sql("adds_to_wishlist", "category", "no_of_adds_to_wishlist", "weighted_adds_to_wishlist")
CATEGORY_WEIGHTED_CART_ADDS_SQL = weighted_sql("adds_to_cart", "category", "no_of_adds_to_cart", "weighted_adds_to_cart")
CATEGORY_WEIGHTED_PURCHASES_SQL = with_lines(
    "SELECT category, no_of_unique_purchases, weighted_unique_purchases FROM (" + weighted_lines_sql("category") + ")")


def _recency_score(key: str) -> str:
    return weighted_signals_sql(key) + "\n" + score_sql(
        key, "weighted_purchases", "weighted_clicks", "weighted_adds_to_wishlist", "weighted_adds_to_cart", _FIXED)


BRAND_POPULARITY_RECENCY_FIXED_WEIGHTS_SQL = _recency_score("brand")
PRODUCT_POPULARITY_RECENCY_FIXED_WEIGHTS_SQL = _recency_score("product_id")

# ---- hashed split and folds -------------------------------------------------------------


def _unit(text: str) -> str:
    return f"(CAST(('0x' || substr(md5({text}), 1, 15)) AS BIGINT)::DOUBLE / 1152921504606846976.0)"


_TRAINING = PRODUCT_TRAINING_TABLE_SQL
PRODUCT_TRAIN_TEST_SPLIT_SQL = f"""
SELECT product_id, CASE WHEN {_unit("'123:' || CAST(product_id AS VARCHAR)")} < 0.3 THEN 'test' ELSE 'train' END AS split
FROM ({_TRAINING})"""

PRODUCT_FOLD_ASSIGNMENT_SQL = f"""
SELECT product_id, 1 AS repeat, CAST(floor({_unit("'123:1:' || CAST(product_id AS VARCHAR)")} * 15) AS INTEGER) AS fold
FROM ({PRODUCT_TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train'"""

# ---- streaming jobs: their final state equals a batch over all rows ------------------------

STREAMING_ORDER_LINES_SQL = with_lines("SELECT * FROM lines", backfill=False)
STREAMING_PRODUCT_SIGNALS_SQL = PRODUCT_SIGNALS_SQL
STREAMING_DAILY_BRAND_VIEWS_SQL = f"""
SELECT brand, CAST(event_time AS DATE) AS event_date, count(*)::BIGINT AS views
FROM (SELECT brand, {event_time('original_timestamp')} AS event_time FROM product_viewed)
WHERE brand IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""
