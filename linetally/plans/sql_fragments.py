"""DuckDB SQL fragments for the expected-result queries beside each plan.

Each expected-result query states, in plain SQL over the same line tables,
what a Spark query must return; the tests compare the two.  These helpers
spell out the shared parsing rules once.
"""

TAB = "chr(9)"
COMMA = "','"
SPACE = "' '"
INTEGER_RE = "'[+-]?[0-9]+'"
DECIMAL_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def split(expr: str, sep: str) -> str:
    """Trailing empty fields dropped; '' is one empty field; only separators is none."""
    return (f"(CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, {sep}) = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({expr}, {sep}), {sep}) END)")


def long(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, {INTEGER_RE}) THEN TRY_CAST({expr} AS BIGINT) END)"


def int32(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, {INTEGER_RE}) THEN TRY_CAST({expr} AS INTEGER) END)"


def float32(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, {DECIMAL_RE}) THEN TRY_CAST({expr} AS FLOAT) END)"


def province(phone: str) -> str:
    return (f"(CASE substr({phone}, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2 "
            f"WHEN '139' THEN 3 ELSE 4 END)")


# Valid flow records of traffic_log: src_file, line_no, arrived, line, event_ms, phone,
# up_flow, down_flow.
FLOWS = f"""
flow_split AS (SELECT *, {split('line', TAB)} AS f FROM traffic_log),
flow_parsed AS (
  SELECT src_file, line_no, arrived, line, len(f) AS n, f[2] AS phone, {long('f[1]')} AS event_ms,
         {long('f[len(f) - 2]')} AS up_flow, {long('f[len(f) - 1]')} AS down_flow
  FROM flow_split),
flows AS (SELECT * FROM flow_parsed WHERE n >= 3 AND up_flow IS NOT NULL AND down_flow IS NOT NULL)"""

# flows with a province (phones of at least three characters).
PROVINCE_FLOWS = FLOWS + f""",
pflows AS (SELECT *, {province('phone')} AS province_id FROM flows WHERE length(phone) >= 3)"""

TOKENS = f"""
tokens AS (SELECT src_file, line_no, unnest({split('line', SPACE)}) AS word FROM text_files)"""

# Valid order lines of order_csv.
ORDERS = f"""
order_split AS (SELECT *, {split('line', COMMA)} AS f FROM order_csv
                WHERE starts_with(string_split(src_file, '/')[-1], 'order')),
orders AS (
  SELECT src_file, line_no, {int32('f[1]')} AS order_id, f[2] AS date_string, f[3] AS p_id,
         {int32('f[4]')} AS amount
  FROM order_split
  WHERE len(f) >= 4 AND {int32('f[1]')} IS NOT NULL AND {int32('f[4]')} IS NOT NULL)"""

# Valid product lines and the current product of each id.
PRODUCTS = f"""
product_split AS (SELECT *, {split('line', COMMA)} AS f FROM product_csv),
products AS (
  SELECT src_file, line_no, f[1] AS p_id, f[2] AS pname, {int32('f[3]')} AS category_id,
         {float32('f[4]')} AS price
  FROM product_split
  WHERE len(f) >= 4 AND {int32('f[3]')} IS NOT NULL AND {float32('f[4]')} IS NOT NULL),
current_products AS (
  SELECT *, count(*) OVER (PARTITION BY p_id) AS versions FROM products
  QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY src_file DESC, line_no DESC) = 1)"""

# The lookup catalogue: each file up to its first empty line, two fields at least.
LOOKUP = f"""
cuts AS (SELECT src_file, min(line_no) AS cut FROM product_csv WHERE line = '' GROUP BY src_file),
lookup_split AS (
  SELECT p.src_file, p.line_no, {split('p.line', COMMA)} AS f FROM product_csv p
  LEFT JOIN cuts c ON p.src_file = c.src_file WHERE c.cut IS NULL OR p.line_no < c.cut),
lookup AS (
  SELECT f[1] AS p_id, f[2] AS pname FROM lookup_split WHERE len(f) >= 2
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY src_file DESC, line_no DESC) = 1),
tsv_orders AS (
  SELECT src_file, line_no, line, {split('line', TAB)}[2] AS p_id FROM order_tsv
  WHERE len({split('line', TAB)}) >= 2)"""

# Valid lines of totals_file.
TOTALS = f"""
totals_split AS (SELECT *, {split('line', TAB)} AS f FROM totals_file),
totals AS (
  SELECT src_file, line_no, f[1] AS phone, {long('f[2]')} AS up_flow, {long('f[3]')} AS down_flow,
         f[4] AS stored_sum, len(f) AS n
  FROM totals_split
  WHERE len(f) >= 3 AND {long('f[2]')} IS NOT NULL AND {long('f[3]')} IS NOT NULL)"""

PHONE_TOTALS_SELECT = """
SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow"""
