"""Reference SQL kept beside the queries it states, for testing them against DuckDB.

Each ``.sql`` file reads views named after the input tables. Derived
statements (a filter or grouping over the JSON check) are composed here.
"""

from __future__ import annotations

from importlib import resources

from rollcall import rules as R


def load(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``rollcall.<package>``."""
    return resources.files(f"rollcall.{package}").joinpath(f"{name}.sql").read_text()


def verify_json() -> str:
    return load("plans", "verify_json")


def expiry_corrections() -> str:
    return (
        f"WITH v AS ({verify_json()})\n"
        "SELECT row_no, nric, birth, vl_expiry_date, expiry FROM v WHERE remarks = 'Mismatched expiry'"
    )


def remark_summary() -> str:
    return (
        f"WITH v AS ({verify_json()})\n"
        "SELECT type, remarks, count(*) AS n_rows, count(DISTINCT nric) AS n_ids FROM v GROUP BY type, remarks"
    )


def explode_licences() -> str:
    return load("operators", "explode_licences")


def licence_status_counts() -> str:
    return (
        f"WITH x AS ({explode_licences()})\n"
        "SELECT type, status, count(*) AS n_licences, count(DISTINCT nric || chr(0) || birth) AS n_keys FROM x GROUP BY type, status"
    )


def unlisted_registry_values() -> str:
    types = ", ".join("'" + t.replace("'", "''") + "'" for t in R.LICENCE_TYPES)
    statuses = ", ".join("'" + s + "'" for s in (R.VALID, *R.STATUSES_FULL))
    return (
        f"WITH x AS ({explode_licences()})\n"
        f"SELECT 'type' AS kind, type AS value, count(*) AS n FROM x WHERE type IS NULL OR type NOT IN ({types}) GROUP BY type\n"
        "UNION ALL\n"
        f"SELECT 'status' AS kind, status AS value, count(*) AS n FROM x WHERE status IS NULL OR status NOT IN ({statuses}) GROUP BY status"
    )


def expiry_format_profile() -> str:
    return (
        f"WITH x AS ({explode_licences()})\n"
        "SELECT status, CASE WHEN expiryDate IS NULL THEN 'null' WHEN expiryDate = '' THEN 'empty' "
        "WHEN expiryDate = 'N.A.' THEN 'N.A.' "
        "WHEN regexp_full_match(expiryDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'yyyy-MM-dd' "
        "WHEN regexp_full_match(expiryDate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN 'dd-MM-yyyy' ELSE 'other' END AS shape, "
        "count(*) AS n FROM x GROUP BY ALL"
    )


def parse_responses() -> str:
    return load("operators", "parse_responses")


def capture_outcome_daily() -> str:
    return (
        f"WITH p AS ({parse_responses()}),\n"
        "c AS (SELECT capture_id, any_value(nric) AS nric, any_value(birth) AS birth, any_value(captured_at) AS captured_at FROM api_captures GROUP BY capture_id)\n"
        "SELECT CAST(c.captured_at AT TIME ZONE 'UTC' AS DATE) AS day,\n"
        "  CASE WHEN p.unreadable THEN 'unreadable' WHEN p.no_record THEN 'no_record' WHEN p.no_licences THEN 'no_licences' ELSE 'licences' END AS outcome,\n"
        "  count(*) AS n, count(DISTINCT c.nric || chr(0) || c.birth) AS n_keys\n"
        "FROM c JOIN p USING (capture_id) GROUP BY ALL"
    )


def lookup_queue() -> str:
    return (
        f"WITH p AS ({parse_responses()}),\n"
        f"v AS ({load('functions', 'validate_id')}),\n"
        f"b AS ({load('functions', 'validate_dob')}),\n"
        f"cur AS ({load('operators', 'current_responses')}),\n"
        "keys AS (SELECT d.nric, d.birth, count(*) AS n_rows FROM drivers d JOIN v USING (row_no) JOIN b USING (row_no)\n"
        "         WHERE v.id_ok AND b.dob_ok GROUP BY d.nric, d.birth)\n"
        "SELECT k.nric, k.birth, CASE WHEN cur.capture_id IS NULL THEN 'no capture' ELSE 'unreadable' END AS reason, k.n_rows\n"
        "FROM keys k LEFT JOIN cur ON cur.nric = k.nric AND cur.birth = k.birth\n"
        "LEFT JOIN p ON p.capture_id = cur.capture_id\n"
        "WHERE cur.capture_id IS NULL OR p.unreadable"
    )


RUN_DATES = ("2026-07-06", "2026-08-03", "2026-09-07", "2026-10-05", "2026-11-02", "2026-12-07")


def _replace_once(text: str, old: str, new: str) -> str:
    if text.count(old) != 1:
        raise ValueError(f"expected one occurrence of {old!r}")
    return text.replace(old, new)


def verify_json_as_of_runs() -> str:
    """The JSON check once per run date, each over the captures landed by the end of that day (UTC)."""
    parts = []
    for d in RUN_DATES:
        shadow = (
            "WITH api_captures AS (SELECT * FROM main.api_captures "
            f"WHERE received_at < CAST(DATE '{d}' + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'),\ncur AS ("
        )
        body = _replace_once(verify_json(), "WITH cur AS (", shadow)
        parts.append(f"SELECT DATE '{d}' AS run_date, row_no, expiry, remarks FROM ({body})")
    return "\nUNION ALL\n".join(parts)


def verify_preview() -> str:
    """The trial run: first 50 rows, no key validation, five statuses, no reconciliation, ``remark``."""
    text = verify_json()
    text = _replace_once(text, "    FROM drivers d\n),", "    FROM (SELECT * FROM drivers ORDER BY row_no LIMIT 50) d\n),")
    text = _replace_once(text, "            WHEN NOT (r.id_ok AND r.dob_ok) THEN 'Invalid NRIC or DOB'\n", "")
    text = _replace_once(
        text,
        "('Approved to Attend Course', 5), ('Pending Licence Issuance', 6),\n           ('Application Withdrawn', 7), ('Expired', 8)",
        "('Approved to Attend Course', 5)",
    )
    return f"WITH v AS ({text})\nSELECT row_no, name, nric, birth, type, car_type, vl_expiry_date, company, vehicle_no, " \
        "CASE WHEN remarks = 'Mismatched expiry' OR remarks IS NULL THEN expiry END AS expiry, " \
        "CASE WHEN remarks = 'Mismatched expiry' THEN NULL ELSE remarks END AS remark FROM v"


def match_eligible() -> str:
    return (
        f"WITH p AS ({parse_responses()}),\n"
        f"cur AS ({load('operators', 'current_responses')}),\n"
        "j AS (SELECT d.row_no, d.type, d.car_type, p.licences FROM drivers d\n"
        "      JOIN cur ON cur.nric = d.nric AND cur.birth = d.birth JOIN p ON p.capture_id = cur.capture_id\n"
        "      WHERE NOT p.unreadable AND p.licences IS NOT NULL),\n"
        "a AS (SELECT *, CASE WHEN type IN ('PRIVATE_HIRE', 'HOURLY_RENTAL') AND coalesce(car_type = 3001, FALSE)\n"
        f"                THEN ['{R.BDVL.replace(chr(39), chr(39) * 2)}']\n"
        "           WHEN type IN ('PRIVATE_HIRE', 'HOURLY_RENTAL')\n"
        f"                THEN ['{R.TDVL.replace(chr(39), chr(39) * 2)}', '{R.PDVL.replace(chr(39), chr(39) * 2)}']\n"
        f"           WHEN type = 'TAXI' THEN ['{R.TDVL.replace(chr(39), chr(39) * 2)}'] END AS allowed FROM j)\n"
        "SELECT row_no, allowed IS NOT NULL AS type_ok, CAST(len(licences) AS INTEGER) AS n_licences,\n"
        "  CASE WHEN allowed IS NOT NULL THEN list_filter(licences, lambda x: x IS NOT NULL AND list_contains(allowed, x.type)) END AS eligible,\n"
        "  CASE WHEN allowed IS NOT NULL THEN CAST(len(list_filter(licences, lambda x: x IS NOT NULL AND list_contains(allowed, x.type))) AS INTEGER) END AS n_eligible\n"
        "FROM a"
    )


def latest_valid_expiry_by_date() -> str:
    """Rows reaching the Valid step: string-maximum expiry and the latest strict yyyy-MM-dd date."""
    text = verify_json()
    text = _replace_once(
        text,
        "        min(p.rank) FILTER (WHERE ru.ltype IS NOT NULL) AS best_rank\n",
        "        min(p.rank) FILTER (WHERE ru.ltype IS NOT NULL) AS best_rank,\n"
        "        max(TRY_CAST(l.lexpiry AS DATE)) FILTER (WHERE ru.ltype IS NOT NULL AND l.lstatus = 'Valid'\n"
        "            AND regexp_full_match(l.lexpiry, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS max_date\n",
    )
    text = _replace_once(text, "x.max_expiry, x.best_rank,", "x.max_expiry, x.best_rank, x.max_date,")
    head = text[: text.rindex("SELECT row_no, name, nric, birth, type, car_type, vl_expiry_date, company, vehicle_no,")]
    return head + "SELECT row_no, max_expiry AS expiry_string, max_date AS expiry_date FROM verdict WHERE pre_remarks IS NULL"


def all_statements() -> dict[str, str]:
    """Query name -> reference SQL."""
    out = {
        "validate_id": load("functions", "validate_id"),
        "validate_dob": load("functions", "validate_dob"),
        "current_responses": load("operators", "current_responses"),
        "current_pages": load("operators", "current_pages"),
        "lookup_registry": load("operators", "lookup_registry"),
        "duplicate_roster_keys": load("operators", "duplicate_roster_keys"),
        "orphan_captures": load("operators", "orphan_captures"),
        "assign_shards": load("operators", "assign_shards"),
        "shard_manifest": load("operators", "shard_manifest"),
        "verify_json": verify_json(),
        "expiry_corrections": expiry_corrections(),
        "remark_summary": remark_summary(),
        "explode_licences": explode_licences(),
        "licence_status_counts": licence_status_counts(),
        "unlisted_registry_values": unlisted_registry_values(),
        "expiry_format_profile": expiry_format_profile(),
        "parse_responses": parse_responses(),
        "capture_outcome_daily": capture_outcome_daily(),
        "lookup_queue": lookup_queue(),
        "verify_json_as_of_runs": verify_json_as_of_runs(),
        "verify_preview": verify_preview(),
        "match_eligible": match_eligible(),
        "latest_valid_expiry_by_date": latest_valid_expiry_by_date(),
    }
    return out
