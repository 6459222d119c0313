"""Shared SQL fragments for the reference queries (DuckDB dialect).

The tables are visible as views named after them: articles, outlets,
keyword_lists and feed_lines.
"""

# Articles with outlet (file base name without its last extension) and tokens
# (lower-cased maximal runs of ASCII letters, digits and underscore).
TAGGED_ARTICLES_CTE = r"""
tagged AS (
  SELECT *,
         regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.[^.]*$', '') AS outlet,
         CASE WHEN content IS NULL THEN []::VARCHAR[]
              ELSE regexp_extract_all(lower(content), '[a-z0-9_]+') END AS tokens
  FROM articles
)"""


def keyword_cte(list_name: str) -> str:
    return (f"kw AS (SELECT DISTINCT keyword FROM keyword_lists "
            f"WHERE list_name = '{list_name}')")


# Rate per 1,000 tokens rounded half up to 3 decimals, on exact integers.
def rate_sql(n: str, t: str) -> str:
    return f"((2000000 * CAST({n} AS HUGEINT) + {t}) // (2 * CAST({t} AS HUGEINT))) / 1000.0"


# Stable split bucket of a url: first 8 hex digits of md5('100:' || url), mod 10,000.
def split_bucket_sql(key: str = "url", seed: int = 100) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT % 10000 AS INTEGER)"


# Hash bucket of an ASCII token, equal to HashingTF with 10,000 features:
# 32-bit MurmurHash3 (x86, seed 42) computed on unsigned integers modulo 2^32,
# then read as signed and taken non-negatively modulo 10,000.
_M32 = "4294967296"


def _mix_k(k: str) -> str:
    return (f"(((((({k}) * 3432918353) % {_M32}) << 15) | (((({k}) * 3432918353) % {_M32}) >> 17))"
            f" % {_M32} * 461845907) % {_M32}")


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) % {_M32}"


def _byte(tok: str, pos: str) -> str:
    return f"CAST(ascii(substr({tok}, {pos}, 1)) AS UBIGINT)"


def token_bucket_sql(tok: str, num_buckets: int = 10000) -> str:
    blocks = (f"list_transform(range(0, length({tok}) // 4), lambda i: "
              f"{_byte(tok, 'i*4+1')} | ({_byte(tok, 'i*4+2')} << 8) | ({_byte(tok, 'i*4+3')} << 16)"
              f" | ({_byte(tok, 'i*4+4')} << 24))")
    body = (f"list_reduce({blocks}, lambda h, k: ({_rotl('xor(h, ' + _mix_k('k') + ')', 13)} * 5 + 3864292196)"
            f" % {_M32}, CAST(42 AS UBIGINT))")
    start = f"(length({tok}) // 4) * 4"
    tail = f"(length({tok}) % 4)"
    k1 = (f"xor(xor(CASE WHEN {tail} >= 3 THEN {_byte(tok, start + ' + 3')} << 16 ELSE 0 END, "
          f"CASE WHEN {tail} >= 2 THEN {_byte(tok, start + ' + 2')} << 8 ELSE 0 END), "
          f"CASE WHEN {tail} >= 1 THEN {_byte(tok, start + ' + 1')} ELSE 0 END)")
    h1 = f"CASE WHEN {tail} > 0 THEN xor({body}, {_mix_k(k1)}) ELSE {body} END"
    h2 = f"xor({h1}, CAST(length({tok}) AS UBIGINT))"
    h3 = f"(xor({h2}, {h2} >> 16) * 2246822507) % {_M32}"
    h4 = f"(xor({h3}, {h3} >> 13) * 3266489909) % {_M32}"
    h5 = f"xor({h4}, {h4} >> 16)"
    signed = f"(CAST({h5} AS BIGINT) - CASE WHEN {h5} >= 2147483648 THEN 4294967296 ELSE 0 END)"
    return f"CAST((({signed} % {num_buckets}) + {num_buckets}) % {num_buckets} AS INTEGER)"


def hashed_ctes(source: str = "tagged") -> str:
    """Per row (rid) of ``source``: its tokens, their buckets, and the IDF weight of every bucket."""
    return f"""
rows_ AS (SELECT row_number() OVER () AS rid, * FROM {source}),
occ AS (SELECT rid, unnest(tokens) AS token FROM rows_),
vocab AS (SELECT token, {token_bucket_sql('token')} AS bucket FROM (SELECT DISTINCT token FROM occ)),
tf AS (SELECT rid, bucket, count(*)::DOUBLE AS count FROM occ JOIN vocab USING (token) GROUP BY rid, bucket),
dfreq AS (SELECT bucket, count(DISTINCT rid) AS df FROM tf GROUP BY bucket),
weights AS (
  SELECT b.range::INTEGER AS bucket, coalesce(d.df, 0) AS doc_freq,
         CASE WHEN coalesce(d.df, 0) >= 5
              THEN ln(((SELECT count(*) FROM rows_) + 1) / (coalesce(d.df, 0) + 1)) ELSE 0.0 END AS weight
  FROM range(10000) b LEFT JOIN dfreq d ON d.bucket = b.range)"""


HASHED_CTES = hashed_ctes("tagged")

# The stance cohort: camp a (label 0) and camp b (label 1) rows, without each camp's highest-position outlet.
STANCE_COHORT_CTE = """
held AS (SELECT outlet, camp,
                camp IN ('a', 'b') AND position = max(position) OVER (PARTITION BY camp) AS held_out
         FROM outlets WHERE camp IN ('a', 'b')),
cohort AS (SELECT t.*, CASE WHEN h.camp = 'b' THEN 1.0 ELSE 0.0 END AS label
           FROM tagged t JOIN held h USING (outlet) WHERE NOT h.held_out)"""
