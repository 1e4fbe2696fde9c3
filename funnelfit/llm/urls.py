"""SQL for the host and path of a ``url`` column. Both are empty if it is null or has no ``://``."""

from string import ascii_lowercase, ascii_uppercase

_URL_PART_SQL = "coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {}), '')"

HOST = f"translate({_URL_PART_SQL.format(1)}, '{ascii_uppercase}', '{ascii_lowercase}')"
PATH = _URL_PART_SQL.format(2)
# Strip credentials, port and trailing dot from ``host``, as they would prevent a blocklist match.
DOMAIN = (
    r"lower(regexp_replace(substring_index(host, '@', -1), '\\.?(:[0-9]*+)?$', ''))"
)
