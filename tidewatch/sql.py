"""Reference SQL (DuckDB dialect) for the jobs, keyed by job name.

Each statement reads the source tables as views under their own names and
states what the job of the same name returns; tests compare the two. The
statements are written independently of the Spark plans: consecutive cycles are
paired by joins and ``NOT EXISTS`` instead of windows, so they check the
windowed implementation rather than repeat it.
"""

from __future__ import annotations

SNAPSHOT_COLS = (
    "shipment_ref, load_port, vessel, etd, transship_etd, transship_ports, transship_vessels, "
    "owner_email, booking_email, cs_email, carrier, client, transfer_reason, voyage, booking, containers"
)

LOG_COLS = (
    "shipment_ref, carrier, client, field, old_value, new_value, owner_email, booking_email, "
    "cs_email, transfer_reason, booking, containers, load_port, cycle_id"
)


def render(ts: str) -> str:
    """SQL rendering a timestamp as change-log text."""
    micros = f"((epoch_us({ts}) % 1000000) + 1000000) % 1000000"
    return (
        f"CASE WHEN {ts} IS NULL THEN NULL ELSE strftime({ts}, '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN {micros} = 0 THEN '' ELSE '.' || lpad(CAST({micros} AS VARCHAR), 6, '0') END END"
    )


# Unicode white space (Java's and Unicode's White_Space set) plus U+001C..U+001F.
BLANK_CLASS = (
    r"[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
)


def non_blank(text: str) -> str:
    return f"coalesce(regexp_matches({text}, '{BLANK_CLASS}'), false)"


# One row per (cycle, shipment_ref): greatest carrier (NULL lowest), then the
# smallest other columns in snapshot order, NULLs last.
KEYED = f"""
keyed AS (
  SELECT cycle_id, {SNAPSHOT_COLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cycle_id, shipment_ref
      ORDER BY carrier DESC NULLS LAST, load_port ASC NULLS LAST, vessel ASC NULLS LAST,
        etd ASC NULLS LAST, transship_etd ASC NULLS LAST, transship_ports ASC NULLS LAST,
        transship_vessels ASC NULLS LAST, owner_email ASC NULLS LAST, booking_email ASC NULLS LAST,
        cs_email ASC NULLS LAST, client ASC NULLS LAST, transfer_reason ASC NULLS LAST,
        voyage ASC NULLS LAST, booking ASC NULLS LAST, containers ASC NULLS LAST) AS rn
    FROM shipment_snapshots) WHERE rn = 1
)"""

# Consecutive present cycles: prev_cycle_id is the greatest present cycle below.
LINKS = """
cycles AS (SELECT DISTINCT cycle_id FROM shipment_snapshots),
links AS (
  SELECT c.cycle_id, (SELECT max(p.cycle_id) FROM cycles p WHERE p.cycle_id < c.cycle_id) AS prev_cycle_id
  FROM cycles c
)"""

# Keys present in both cycles of a pair, with old values.
PAIRS = """
pairs AS (
  SELECT n.*, l.prev_cycle_id, o.vessel AS o_vessel, o.etd AS o_etd,
    o.transship_vessels AS o_transship_vessels, o.transship_etd AS o_transship_etd, o.voyage AS o_voyage
  FROM keyed n JOIN links l ON l.cycle_id = n.cycle_id
  JOIN keyed o ON o.cycle_id = l.prev_cycle_id AND o.shipment_ref = n.shipment_ref
)"""

# One row per differing tracked field, rendered.
FIELD_ROWS = f"""
fc AS (
  SELECT cycle_id, shipment_ref, 1 AS pos, 'vessel' AS field, o_vessel AS old_value, vessel AS new_value
    FROM pairs WHERE o_vessel IS DISTINCT FROM vessel
  UNION ALL
  SELECT cycle_id, shipment_ref, 2, 'etd', {render('o_etd')}, {render('etd')}
    FROM pairs WHERE o_etd IS DISTINCT FROM etd
  UNION ALL
  SELECT cycle_id, shipment_ref, 3, 'transship_vessels', o_transship_vessels, transship_vessels
    FROM pairs WHERE o_transship_vessels IS DISTINCT FROM transship_vessels
  UNION ALL
  SELECT cycle_id, shipment_ref, 4, 'transship_etd', {render('o_transship_etd')}, {render('transship_etd')}
    FROM pairs WHERE o_transship_etd IS DISTINCT FROM transship_etd
  UNION ALL
  SELECT cycle_id, shipment_ref, 5, 'voyage', o_voyage, voyage
    FROM pairs WHERE o_voyage IS DISTINCT FROM voyage
)"""

CHANGED = f"""
changed AS (
  SELECT c.cycle_id, c.shipment_ref, c.date_changed, n.transfer_reason,
    NOT c.date_changed AS keep_default,
    (NOT c.date_changed) OR {non_blank('n.transfer_reason')} AS keep_with_reason
  FROM (SELECT cycle_id, shipment_ref, bool_or(field IN ('etd', 'transship_etd')) AS date_changed
        FROM fc GROUP BY 1, 2) c
  JOIN keyed n ON n.cycle_id = c.cycle_id AND n.shipment_ref = c.shipment_ref
)"""

DEPARTURES = """
deps AS (
  SELECT shipment_ref, max(departed_at) AS departed_at FROM movements
  WHERE shipment_ref IS NOT NULL GROUP BY 1
)"""

REMOVED = """
removed AS (
  SELECT l.cycle_id AS removed_cycle, l.prev_cycle_id, o.shipment_ref
  FROM links l JOIN keyed o ON o.cycle_id = l.prev_cycle_id
  WHERE NOT EXISTS (SELECT 1 FROM keyed n WHERE n.cycle_id = l.cycle_id AND n.shipment_ref = o.shipment_ref)
)"""

ADDED = """
added AS (
  SELECT n.cycle_id, l.prev_cycle_id, n.shipment_ref
  FROM keyed n JOIN links l ON l.cycle_id = n.cycle_id
  WHERE l.prev_cycle_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM keyed o WHERE o.cycle_id = l.prev_cycle_id AND o.shipment_ref = n.shipment_ref)
)"""


def log_rows(keep: str) -> str:
    """Gated log rows; ``keep`` is the reason-gate column of ``changed``."""
    return f"""
logrows AS (
  SELECT fc.shipment_ref, n.carrier, n.client, fc.field, fc.old_value, fc.new_value, n.owner_email,
    n.booking_email, n.cs_email, n.transfer_reason, n.booking, n.containers, n.load_port, fc.cycle_id,
    fc.pos, ch.{keep} AS reason_kept,
    (fc.field NOT LIKE '%transship%' OR d.departed_at IS NOT NULL) AS departure_kept
  FROM fc JOIN keyed n ON n.cycle_id = fc.cycle_id AND n.shipment_ref = fc.shipment_ref
  JOIN changed ch ON ch.cycle_id = fc.cycle_id AND ch.shipment_ref = fc.shipment_ref
  LEFT JOIN deps d ON d.shipment_ref = fc.shipment_ref
),
appended AS (SELECT * FROM logrows WHERE reason_kept AND departure_kept)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


DIFF_CTES = with_ctes(KEYED, LINKS, PAIRS, FIELD_ROWS, CHANGED)
LOG_CTES = with_ctes(KEYED, LINKS, PAIRS, FIELD_ROWS, CHANGED, DEPARTURES, REMOVED, log_rows("keep_default"))
LOG_CTES_WITH_REASON = with_ctes(
    KEYED, LINKS, PAIRS, FIELD_ROWS, CHANGED, DEPARTURES, REMOVED, log_rows("keep_with_reason")
)

VISIBLE = """
SELECT {cols} FROM appended a
WHERE NOT EXISTS (SELECT 1 FROM removed r WHERE r.shipment_ref = a.shipment_ref AND r.removed_cycle > a.cycle_id)
"""

HISTORY_REPLAY_SQL = LOG_CTES + VISIBLE.format(cols=LOG_COLS)
HISTORY_REPLAY_WITH_REASON_SQL = LOG_CTES_WITH_REASON + VISIBLE.format(cols=LOG_COLS)

# The visible log as a CTE, for the report statements.
REPORT_INPUT = LOG_CTES + ", visible AS (" + VISIBLE.format(cols=LOG_COLS) + ")"

REPORT_CTE = """,
report AS (
  SELECT shipment_ref, carrier, client,
    count(*) OVER (PARTITION BY shipment_ref) AS change_count, field,
    CASE WHEN field = 'vessel' THEN old_value END AS vessel_old,
    CASE WHEN field = 'voyage' THEN old_value END AS voyage_old,
    CASE WHEN field = 'vessel' THEN new_value END AS vessel_new,
    CASE WHEN field = 'voyage' THEN new_value END AS voyage_new,
    CASE WHEN field = 'etd' THEN old_value END AS etd_old,
    CASE WHEN field = 'etd' THEN new_value END AS etd_new,
    CASE WHEN field = 'transship_vessels' THEN old_value END AS transship_vessels_old,
    CASE WHEN field = 'transship_vessels' THEN new_value END AS transship_vessels_new,
    CASE WHEN field = 'transship_etd' THEN old_value END AS transship_etd_old,
    CASE WHEN field = 'transship_etd' THEN new_value END AS transship_etd_new,
    booking, containers, load_port, owner_email, booking_email, cs_email, transfer_reason, cycle_id,
    row_number() OVER (PARTITION BY shipment_ref ORDER BY cycle_id,
      CASE field WHEN 'vessel' THEN 1 WHEN 'etd' THEN 2 WHEN 'transship_vessels' THEN 3
        WHEN 'transship_etd' THEN 4 WHEN 'voyage' THEN 5 ELSE 6 END, field) AS row_in_group
  FROM visible
),
banded AS (
  SELECT *,
    CASE WHEN change_count >= 4 THEN 'high' WHEN change_count = 3 THEN 'medium'
      WHEN change_count >= 1 THEN 'low' END AS severity,
    CASE WHEN change_count >= 4 THEN 'FDE2E2' WHEN change_count = 3 THEN 'FFF9E5'
      WHEN change_count >= 1 THEN 'E8F1FA' END AS fill_color,
    row_in_group > 1 AS is_detail
  FROM report
)"""

REPORT_COLS = (
    "shipment_ref, carrier, client, change_count, field, vessel_old, voyage_old, vessel_new, voyage_new, "
    "etd_old, etd_new, transship_vessels_old, transship_vessels_new, transship_etd_old, transship_etd_new, "
    "booking, containers, load_port, owner_email, booking_email, cs_email, transfer_reason"
)

CHANGE_REPORT_SQL = (
    REPORT_INPUT
    + REPORT_CTE
    + f" SELECT {REPORT_COLS}, cycle_id, severity, fill_color, row_in_group, is_detail FROM banded"
)

COUNTS_CTE = """,
counts AS (SELECT shipment_ref, count(*) AS change_count FROM visible GROUP BY 1),
bands AS (
  SELECT shipment_ref, change_count,
    CASE WHEN change_count >= 4 THEN 'high' WHEN change_count = 3 THEN 'medium'
      WHEN change_count >= 1 THEN 'low' END AS severity,
    CASE WHEN change_count >= 4 THEN 'FDE2E2' WHEN change_count = 3 THEN 'FFF9E5'
      WHEN change_count >= 1 THEN 'E8F1FA' END AS fill_color
  FROM counts
)"""


def _widths_sql() -> str:
    cols = [c.strip() for c in REPORT_COLS.split(",")]
    parts = []
    for i, c in enumerate(cols, start=1):
        if c == "change_count":
            text = "CASE WHEN change_count <> 0 THEN CAST(change_count AS VARCHAR) END"
        else:
            text = f"CASE WHEN {c} <> '' THEN {c} END"
        parts.append(
            f"SELECT {i} AS position, '{c}' AS column_name, "
            f"least(greatest(greatest(coalesce(max(length({text})), 0), {len(c)}) + 2, 10), 50) AS width FROM banded"
        )
    return REPORT_INPUT + REPORT_CTE + " " + " UNION ALL ".join(parts)


# The open-shipment view.
VIEW_CTES = """
WITH mv AS (
  SELECT * FROM movements
  WHERE shipment_ref ILIKE 'EM%' AND etd IS NOT NULL AND departed_at IS NULL AND closed_at IS NULL
),
srv AS (SELECT * FROM movement_services WHERE service_code = 1),
eq AS (
  SELECT e.movement_id, t.name AS type_name, count(*) AS n
  FROM equipment_units e LEFT JOIN equipment_types t ON t.type_id = e.type_id GROUP BY 1, 2
),
cont AS (
  SELECT movement_id,
    string_agg(CAST(n AS VARCHAR) || ' X ' || type_name, ' / ' ORDER BY type_name) AS containers
  FROM eq GROUP BY 1
),
tr AS (
  SELECT l.movement_id,
    string_agg(DISTINCT p.name, ' / ' ORDER BY p.name) AS transship_ports,
    string_agg(DISTINCT v.name, ' / ' ORDER BY v.name) AS transship_vessels,
    min(l.etd) AS transship_etd
  FROM legs l LEFT JOIN ports p ON p.location_id = l.location_id
  LEFT JOIN vessels v ON v.vessel_id = l.vessel_id GROUP BY 1
),
view_rows AS (
  SELECT mv.movement_id, mv.shipment_ref, mv.etd, lp.name AS load_port, dp.name AS destination_port,
    vs.name AS vessel, tr.transship_etd, tr.transship_ports, tr.transship_vessels,
    ow.email AS owner_email, bk.email AS booking_email, cs.email AS cs_email,
    ca.name AS carrier, cl.name AS client, rs.name AS transfer_reason, vy.name AS voyage,
    mv.booking, cont.containers
  FROM mv JOIN srv ON srv.movement_id = mv.movement_id
  LEFT JOIN parties ca ON ca.party_id = srv.supplier_id
  LEFT JOIN parties cl ON cl.party_id = mv.client_id
  LEFT JOIN staff_users ow ON ow.user_id = mv.owner_id
  LEFT JOIN staff_users bk ON bk.user_id = mv.booking_user_id
  LEFT JOIN staff_users cs ON cs.user_id = mv.cs_user_id
  LEFT JOIN ports lp ON lp.location_id = mv.origin_id
  LEFT JOIN ports dp ON dp.location_id = mv.destination_id
  LEFT JOIN vessels vs ON vs.vessel_id = mv.vessel_id
  LEFT JOIN transfer_reasons rs ON rs.reason_id = mv.reason_id
  LEFT JOIN voyages vy ON vy.voyage_id = mv.voyage_id
  LEFT JOIN cont ON cont.movement_id = mv.movement_id
  LEFT JOIN tr ON tr.movement_id = mv.movement_id
),
keyed_view AS (
  SELECT * EXCLUDE (rn, movement_id) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY shipment_ref
      ORDER BY carrier DESC NULLS LAST, etd ASC NULLS LAST, load_port ASC NULLS LAST,
        destination_port ASC NULLS LAST, vessel ASC NULLS LAST, transship_etd ASC NULLS LAST,
        transship_ports ASC NULLS LAST, transship_vessels ASC NULLS LAST, owner_email ASC NULLS LAST,
        booking_email ASC NULLS LAST, cs_email ASC NULLS LAST, client ASC NULLS LAST,
        transfer_reason ASC NULLS LAST, voyage ASC NULLS LAST, booking ASC NULLS LAST,
        containers ASC NULLS LAST) AS rn
    FROM view_rows) WHERE rn = 1
)"""

VIEW_COLS = (
    "shipment_ref, etd, load_port, destination_port, vessel, transship_etd, transship_ports, "
    "transship_vessels, owner_email, booking_email, cs_email, carrier, client, transfer_reason, voyage, "
    "booking, containers"
)

# Past delays, once per movement and carrier name.
DELAYS = """
carried AS (
  SELECT DISTINCT m.movement_id, ca.name AS carrier, po.name AS load_port, m.etd,
    epoch_us(m.departed_at) - epoch_us(m.etd) AS delay
  FROM movements m JOIN movement_services s ON s.movement_id = m.movement_id AND s.service_code = 1
  LEFT JOIN parties ca ON ca.party_id = s.supplier_id
  LEFT JOIN ports po ON po.location_id = m.origin_id
  WHERE m.shipment_ref ILIKE 'EM%' AND m.etd IS NOT NULL AND m.departed_at IS NOT NULL)"""

# One poll: the latest stored cycle against the keyed current view.
MONITOR_CYCLE_SQL = (
    VIEW_CTES
    + f""",
latest AS (SELECT max(cycle_id) AS g FROM shipment_snapshots),
old AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY shipment_ref
      ORDER BY carrier DESC NULLS LAST, load_port ASC NULLS LAST, vessel ASC NULLS LAST,
        etd ASC NULLS LAST, transship_etd ASC NULLS LAST, transship_ports ASC NULLS LAST,
        transship_vessels ASC NULLS LAST, owner_email ASC NULLS LAST, booking_email ASC NULLS LAST,
        cs_email ASC NULLS LAST, client ASC NULLS LAST, transfer_reason ASC NULLS LAST,
        voyage ASC NULLS LAST, booking ASC NULLS LAST, containers ASC NULLS LAST) AS rn
    FROM shipment_snapshots s, latest WHERE s.cycle_id = latest.g) WHERE rn = 1
),
pairs AS (
  SELECT n.*, o.vessel AS o_vessel, o.etd AS o_etd, o.transship_vessels AS o_transship_vessels,
    o.transship_etd AS o_transship_etd, o.voyage AS o_voyage
  FROM keyed_view n JOIN old o ON o.shipment_ref = n.shipment_ref
),
fc AS (
  SELECT shipment_ref, 'vessel' AS field, o_vessel AS old_value, vessel AS new_value
    FROM pairs WHERE o_vessel IS DISTINCT FROM vessel
  UNION ALL SELECT shipment_ref, 'etd', {render('o_etd')}, {render('etd')}
    FROM pairs WHERE o_etd IS DISTINCT FROM etd
  UNION ALL SELECT shipment_ref, 'transship_vessels', o_transship_vessels, transship_vessels
    FROM pairs WHERE o_transship_vessels IS DISTINCT FROM transship_vessels
  UNION ALL SELECT shipment_ref, 'transship_etd', {render('o_transship_etd')}, {render('transship_etd')}
    FROM pairs WHERE o_transship_etd IS DISTINCT FROM transship_etd
  UNION ALL SELECT shipment_ref, 'voyage', o_voyage, voyage
    FROM pairs WHERE o_voyage IS DISTINCT FROM voyage
),
{DEPARTURES.strip()}
SELECT fc.shipment_ref, n.carrier, n.client, fc.field, fc.old_value, fc.new_value, n.owner_email,
  n.booking_email, n.cs_email, n.transfer_reason, n.booking, n.containers, n.load_port,
  (SELECT g FROM latest) + 1 AS cycle_id
FROM fc JOIN keyed_view n ON n.shipment_ref = fc.shipment_ref
LEFT JOIN deps d ON d.shipment_ref = fc.shipment_ref
WHERE NOT EXISTS (SELECT 1 FROM fc f2 WHERE f2.shipment_ref = fc.shipment_ref AND f2.field IN ('etd', 'transship_etd'))
  AND (fc.field NOT LIKE '%transship%' OR d.departed_at IS NOT NULL)
"""
)

STORED_COLS = "cycle_id, " + SNAPSHOT_COLS

_SQL: dict[str, str] = {
    # extraction
    "source_scan": "SELECT * FROM movements",
    "filter_ref_prefix": "SELECT * FROM movements WHERE shipment_ref ILIKE 'EM%'",
    "filter_open": (
        "SELECT movement_id, shipment_ref, etd FROM movements "
        "WHERE etd IS NOT NULL AND departed_at IS NULL AND closed_at IS NULL"
    ),
    "filter_service": "SELECT movement_id, service_code, supplier_id FROM movement_services WHERE service_code = 1",
    "join_service": (
        "SELECT m.movement_id, m.shipment_ref, s.supplier_id FROM movements m "
        "JOIN movement_services s ON s.movement_id = m.movement_id WHERE s.service_code = 1"
    ),
    "dimension_lookups": """
        SELECT m.movement_id, ca.name AS carrier, cl.name AS client, ow.email AS owner_email,
          bk.email AS booking_email, cs.email AS cs_email, lp.name AS load_port, dp.name AS destination_port,
          vs.name AS vessel, rs.name AS transfer_reason, vy.name AS voyage
        FROM movements m JOIN movement_services s ON s.movement_id = m.movement_id AND s.service_code = 1
        LEFT JOIN parties ca ON ca.party_id = s.supplier_id
        LEFT JOIN parties cl ON cl.party_id = m.client_id
        LEFT JOIN staff_users ow ON ow.user_id = m.owner_id
        LEFT JOIN staff_users bk ON bk.user_id = m.booking_user_id
        LEFT JOIN staff_users cs ON cs.user_id = m.cs_user_id
        LEFT JOIN ports lp ON lp.location_id = m.origin_id
        LEFT JOIN ports dp ON dp.location_id = m.destination_id
        LEFT JOIN vessels vs ON vs.vessel_id = m.vessel_id
        LEFT JOIN transfer_reasons rs ON rs.reason_id = m.reason_id
        LEFT JOIN voyages vy ON vy.voyage_id = m.voyage_id""",
    "child_lookups": """
        SELECT 'equipment' AS kind, e.movement_id, t.name AS name, CAST(NULL AS VARCHAR) AS port,
          CAST(NULL AS VARCHAR) AS vessel, CAST(NULL AS TIMESTAMP) AS etd
        FROM equipment_units e LEFT JOIN equipment_types t ON t.type_id = e.type_id
        UNION ALL
        SELECT 'leg', l.movement_id, NULL, p.name, v.name, l.etd
        FROM legs l LEFT JOIN ports p ON p.location_id = l.location_id
        LEFT JOIN vessels v ON v.vessel_id = l.vessel_id""",
    "equipment_counts": (
        "SELECT e.movement_id, t.name AS type_name, count(*) AS n FROM equipment_units e "
        "LEFT JOIN equipment_types t ON t.type_id = e.type_id GROUP BY 1, 2"
    ),
    "quantity_label": (
        "SELECT movement_id, type_name, CAST(n AS VARCHAR) || ' X ' || type_name AS label FROM ("
        "SELECT e.movement_id, t.name AS type_name, count(*) AS n FROM equipment_units e "
        "LEFT JOIN equipment_types t ON t.type_id = e.type_id GROUP BY 1, 2)"
    ),
    "container_summary": VIEW_CTES + " SELECT movement_id, containers FROM cont",
    "distinct_leg_lists": VIEW_CTES + " SELECT movement_id, transship_ports, transship_vessels FROM tr",
    "earliest_leg_etd": "SELECT movement_id, min(etd) AS transship_etd FROM legs GROUP BY 1",
    "leg_summary": VIEW_CTES + " SELECT movement_id, transship_ports, transship_vessels, transship_etd FROM tr",
    "join_child_summaries": VIEW_CTES
    + """ SELECT m.movement_id, cont.containers, tr.transship_ports, tr.transship_vessels, tr.transship_etd
        FROM movements m LEFT JOIN cont ON cont.movement_id = m.movement_id
        LEFT JOIN tr ON tr.movement_id = m.movement_id""",
    "open_shipments": VIEW_CTES + f" SELECT {VIEW_COLS} FROM view_rows",
    "keyed_view": VIEW_CTES + f" SELECT {VIEW_COLS} FROM keyed_view",
    "project_columns": VIEW_CTES + f" SELECT {SNAPSHOT_COLS} FROM view_rows",
    "non_blank": f"SELECT reason_id, name, {non_blank('name')} AS non_blank FROM transfer_reasons",
    "render_value": (
        f"SELECT etd, {render('etd')} AS text FROM (SELECT DISTINCT etd FROM shipment_snapshots "
        "WHERE etd IS NOT NULL)"
    ),
    "duplicate_shipment_refs": VIEW_CTES
    + """ SELECT shipment_ref, count(*) AS view_rows, count(DISTINCT movement_id) AS movements,
          count(DISTINCT carrier) AS carriers
        FROM view_rows GROUP BY 1 HAVING count(*) > 1""",
    # diff
    "dedupe_by_key": with_ctes(KEYED) + f" SELECT {STORED_COLS} FROM keyed",
    "snapshot_diff": with_ctes(KEYED, LINKS, PAIRS, FIELD_ROWS, ADDED, REMOVED)
    + """ SELECT cycle_id, prev_cycle_id, shipment_ref, 'added' AS status FROM added
        UNION ALL SELECT removed_cycle, prev_cycle_id, shipment_ref, 'removed' FROM removed
        UNION ALL SELECT DISTINCT f.cycle_id, l.prev_cycle_id, f.shipment_ref, 'changed'
          FROM fc f JOIN links l ON l.cycle_id = f.cycle_id""",
    "key_sets": with_ctes(KEYED, LINKS, ADDED, REMOVED)
    + """,
        compared AS (
          SELECT n.cycle_id, n.shipment_ref FROM keyed n JOIN links l ON l.cycle_id = n.cycle_id
          JOIN keyed o ON o.cycle_id = l.prev_cycle_id AND o.shipment_ref = n.shipment_ref)
        SELECT cycle_id, shipment_ref, 'added' AS key_set FROM added
        UNION ALL SELECT removed_cycle, shipment_ref, 'removed' FROM removed
        UNION ALL SELECT cycle_id, shipment_ref, 'compared' FROM compared
        UNION ALL SELECT DISTINCT cycle_id, shipment_ref, 'union' FROM (
          SELECT cycle_id, shipment_ref FROM added UNION ALL SELECT removed_cycle, shipment_ref FROM removed
          UNION ALL SELECT cycle_id, shipment_ref FROM compared)""",
    "field_changes": DIFF_CTES
    + """ SELECT cycle_id, shipment_ref,
          list({'field': field, 'old_value': old_value, 'new_value': new_value} ORDER BY pos) AS changes
        FROM fc GROUP BY 1, 2""",
    "unpivot_changes": DIFF_CTES + " SELECT cycle_id, shipment_ref, field, old_value, new_value FROM fc",
    "reason_gate": DIFF_CTES
    + " SELECT cycle_id, shipment_ref, date_changed, keep_default, keep_with_reason FROM changed",
    "enrich_changes": DIFF_CTES
    + """ SELECT c.cycle_id, c.shipment_ref, n.carrier, n.client, n.owner_email, n.booking_email, n.cs_email,
          n.transfer_reason, n.booking, n.containers, n.load_port
        FROM changed c JOIN keyed n ON n.cycle_id = c.cycle_id AND n.shipment_ref = c.shipment_ref""",
    "departure_lookup": with_ctes(DEPARTURES)
    + """ SELECT s.shipment_ref, d.departed_at FROM (SELECT DISTINCT shipment_ref FROM shipment_snapshots) s
        LEFT JOIN deps d ON d.shipment_ref = s.shipment_ref""",
    "departure_gate": with_ctes(KEYED, LINKS, PAIRS, FIELD_ROWS, DEPARTURES)
    + """ SELECT f.cycle_id, f.shipment_ref, f.field, d.departed_at,
          (f.field NOT LIKE '%transship%' OR d.departed_at IS NOT NULL) AS kept
        FROM fc f LEFT JOIN deps d ON d.shipment_ref = f.shipment_ref""",
    "diff_summary": with_ctes(KEYED, LINKS, PAIRS, FIELD_ROWS, CHANGED, ADDED, REMOVED)
    + """,
        grid AS (
          SELECT l.cycle_id, s.status FROM links l,
            (VALUES ('added'), ('removed'), ('changed')) s(status)
          WHERE l.prev_cycle_id IS NOT NULL),
        counted AS (
          SELECT cycle_id, 'added' AS status, count(*) AS n FROM added GROUP BY 1
          UNION ALL SELECT removed_cycle, 'removed', count(*) FROM removed GROUP BY 1
          UNION ALL SELECT cycle_id, 'changed', count(*) FROM changed WHERE keep_default GROUP BY 1)
        SELECT g.cycle_id, g.status, coalesce(c.n, 0) AS n
        FROM grid g LEFT JOIN counted c ON c.cycle_id = g.cycle_id AND c.status = g.status""",
    "diff_json": with_ctes(KEYED, LINKS, PAIRS, FIELD_ROWS, ADDED, REMOVED)
    + """,
        docs AS (
          SELECT cycle_id, shipment_ref, 'changed' AS status,
            list({'field': field, 'old': old_value, 'new': new_value} ORDER BY pos) AS changes
          FROM fc GROUP BY 1, 2
          UNION ALL SELECT cycle_id, shipment_ref, 'added', [] FROM added
          UNION ALL SELECT removed_cycle, shipment_ref, 'removed', [] FROM removed)
        SELECT cycle_id, shipment_ref, status,
          CAST(json_object('key', shipment_ref, 'status', status, 'changes', to_json(changes)) AS VARCHAR) AS doc
        FROM docs""",
    # monitor
    "history_replay": HISTORY_REPLAY_SQL,
    "history_replay_with_reason": HISTORY_REPLAY_WITH_REASON_SQL,
    "monitor_stream": HISTORY_REPLAY_SQL,
    "changelog_scan": HISTORY_REPLAY_SQL,
    "changelog_append": LOG_CTES + f" SELECT {LOG_COLS} FROM appended",
    "changelog_purge": LOG_CTES
    + f""" SELECT {', '.join('a.' + c.strip() for c in LOG_COLS.split(','))}, min(r.removed_cycle) AS removed_cycle_id
        FROM appended a JOIN removed r ON r.shipment_ref = a.shipment_ref AND r.removed_cycle > a.cycle_id
        GROUP BY ALL""",
    "change_history_by_field": LOG_CTES + " SELECT cycle_id, field, count(*) AS n FROM appended GROUP BY 1, 2",
    "gated_changes": LOG_CTES
    + """ SELECT cycle_id, shipment_ref, field, old_value, new_value,
          CASE WHEN NOT reason_kept THEN 'reason_gate' ELSE 'departure_gate' END AS dropped_by
        FROM logrows WHERE NOT (reason_kept AND departure_kept)""",
    "monitor_cycle": MONITOR_CYCLE_SQL,
    "store_compaction": REPORT_INPUT.replace(LOG_COLS + " FROM appended a", LOG_COLS + ", pos FROM appended a")
    + f""",
        listed AS (
          SELECT shipment_ref, list({{'cycle_id': cycle_id, 'field': field, 'old_value': old_value,
            'new_value': new_value}} ORDER BY cycle_id, pos) AS changes FROM visible GROUP BY 1)
        SELECT k.cycle_id, {", ".join(f"k.{c}" for c in SNAPSHOT_COLS.split(", "))}, coalesce(changes, []) AS changes
        FROM keyed k LEFT JOIN listed c ON c.shipment_ref = k.shipment_ref
        WHERE k.cycle_id = (SELECT max(cycle_id) FROM cycles)""",
    "keyed_update_stream": with_ctes(
        KEYED,
        PAIRS.replace("JOIN links l ON l.cycle_id = n.cycle_id", "").replace("l.prev_cycle_id AS", "o.cycle_id AS").replace(
            "l.prev_cycle_id,", "o.cycle_id AS prev_cycle_id,").replace(
            "o.cycle_id = l.prev_cycle_id",
            "o.cycle_id = (SELECT max(p.cycle_id) FROM keyed p WHERE p.shipment_ref = n.shipment_ref AND p.cycle_id < n.cycle_id)",
        ),
        FIELD_ROWS,
    )
    + """
        SELECT shipment_ref, cycle_id, field AS event, old_value, new_value FROM fc
        UNION ALL
        SELECT shipment_ref, cycle_id + 3, 'silent', NULL, NULL FROM keyed k
        WHERE cycle_id + 3 <= (SELECT max(cycle_id) FROM shipment_snapshots)
          AND NOT EXISTS (SELECT 1 FROM keyed n WHERE n.shipment_ref = k.shipment_ref
            AND n.cycle_id BETWEEN k.cycle_id + 1 AND k.cycle_id + 3)""",
    "departure_slippage": with_ctes(KEYED, LINKS, PAIRS)
    + """,
        shifts AS (
          SELECT carrier, epoch_us(etd) - epoch_us(o_etd) AS shift FROM pairs
          WHERE o_etd IS NOT NULL AND etd IS NOT NULL AND o_etd <> etd)
        SELECT carrier, count(*) AS etd_changes, count(*) FILTER (WHERE shift > 0) AS later,
          count(*) FILTER (WHERE shift < 0) AS earlier,
          CAST(sum(shift) AS DOUBLE) / count(*) / 3600000000.0 AS mean_shift_hours,
          CAST(max(shift) FILTER (WHERE shift > 0) AS DOUBLE) / 3600000000.0 AS max_delay_hours
        FROM shifts GROUP BY 1""",
    "carrier_roll_rate": LOG_CTES
    + """,
        tracked AS (SELECT carrier, count(DISTINCT shipment_ref) AS shipments FROM keyed GROUP BY 1),
        rolls AS (
          SELECT carrier, count(DISTINCT shipment_ref) AS rolled_shipments, count(*) AS vessel_changes
          FROM appended WHERE field = 'vessel' GROUP BY 1)
        SELECT t.carrier, t.shipments, coalesce(r.rolled_shipments, 0) AS rolled_shipments,
          coalesce(r.vessel_changes, 0) AS vessel_changes,
          CAST(coalesce(r.rolled_shipments, 0) AS DOUBLE) / t.shipments AS roll_share
        FROM tracked t LEFT JOIN rolls r ON r.carrier IS NOT DISTINCT FROM t.carrier""",
    "shipment_presence_runs": with_ctes(KEYED, LINKS)
    + """,
        numbered AS (SELECT cycle_id, row_number() OVER (ORDER BY cycle_id) AS idx FROM cycles),
        islands AS (
          SELECT k.shipment_ref, k.cycle_id,
            n.idx - row_number() OVER (PARTITION BY k.shipment_ref ORDER BY k.cycle_id) AS island
          FROM keyed k JOIN numbered n ON n.cycle_id = k.cycle_id)
        SELECT shipment_ref, min(cycle_id) AS first_cycle_id, max(cycle_id) AS last_cycle_id,
          count(*) AS cycles, max(cycle_id) = (SELECT max(cycle_id) FROM cycles) AS open_at_end
        FROM islands GROUP BY shipment_ref, island""",
    "snapshot_load": (
        f"SELECT {STORED_COLS} FROM shipment_snapshots "
        "WHERE cycle_id = (SELECT max(cycle_id) FROM shipment_snapshots)"
    ),
    "snapshot_replace": VIEW_CTES
    + f""",
        latest AS (SELECT max(cycle_id) AS g FROM shipment_snapshots)
        SELECT (SELECT coalesce(g + 1, 0) FROM latest) AS cycle_id, {SNAPSHOT_COLS} FROM keyed_view
        UNION ALL
        SELECT {STORED_COLS} FROM shipment_snapshots
        WHERE cycle_id = (SELECT g FROM latest) AND NOT EXISTS (SELECT 1 FROM keyed_view)""",
    "snapshot_clear": f"SELECT {STORED_COLS} FROM shipment_snapshots WHERE false",
    # report
    "change_report": CHANGE_REPORT_SQL,
    "change_report_with_reason": CHANGE_REPORT_SQL.replace(LOG_CTES, LOG_CTES_WITH_REASON),
    "report_export": CHANGE_REPORT_SQL,
    "spread_old_new": REPORT_INPUT
    + REPORT_CTE
    + """ SELECT shipment_ref, cycle_id, field, vessel_old, voyage_old, vessel_new, voyage_new, etd_old, etd_new,
          transship_vessels_old, transship_vessels_new, transship_etd_old, transship_etd_new FROM report""",
    "change_counts": REPORT_INPUT + COUNTS_CTE + " SELECT shipment_ref, change_count FROM counts",
    "severity_band": REPORT_INPUT + COUNTS_CTE + " SELECT * FROM bands",
    "severity_counts": REPORT_INPUT
    + COUNTS_CTE
    + """ SELECT s.severity, count(b.shipment_ref) AS shipments
        FROM (VALUES ('low'), ('medium'), ('high')) s(severity) LEFT JOIN bands b ON b.severity = s.severity
        GROUP BY 1""",
    "report_outline": REPORT_INPUT
    + REPORT_CTE
    + " SELECT shipment_ref, cycle_id, field, row_in_group, row_in_group > 1 AS is_detail FROM report",
    "report_sort": REPORT_INPUT
    + REPORT_CTE
    + """ SELECT shipment_ref, cycle_id, field, row_in_group,
          row_number() OVER (ORDER BY shipment_ref ASC NULLS LAST, row_in_group) AS position FROM report""",
    "column_widths": _widths_sql(),
    "report_subject": (
        "SELECT max(taken_at) AS as_of, 'Shipment change report ' || strftime(max(taken_at), '%Y-%m-%d %H:%M:%S') "
        "AS subject FROM shipment_snapshots"
    ),
    # analyses
    "departure_punctuality": "WITH "
    + DELAYS
    + """,
        ranked AS (
          SELECT *, count(*) OVER (PARTITION BY carrier, load_port ORDER BY delay) AS up_to,
            count(*) OVER (PARTITION BY carrier, load_port) AS n
          FROM carried)
        SELECT carrier, load_port, count(*) AS movements, avg(delay) / 3.6e9 AS mean_delay,
          median(delay) / 3.6e9 AS median_delay,
          min(delay) FILTER (WHERE 10 * up_to >= 9 * n) / 3.6e9 AS p90_delay
        FROM ranked GROUP BY 1, 2""",
    "sailing_rolls": with_ctes(KEYED, LINKS)
    + """,
        rolls AS (
          SELECT o.vessel AS off_vessel, o.voyage AS off_voyage, k.vessel AS on_vessel, k.voyage AS on_voyage
          FROM keyed k JOIN links l ON l.cycle_id = k.cycle_id
          JOIN keyed o ON o.cycle_id = l.prev_cycle_id AND o.shipment_ref = k.shipment_ref
          WHERE o.vessel IS NOT NULL AND o.voyage IS NOT NULL AND k.vessel IS NOT NULL AND k.voyage IS NOT NULL
            AND (o.vessel <> k.vessel OR o.voyage <> k.voyage))
        SELECT k.vessel, k.voyage, count(DISTINCT k.shipment_ref) AS shipments,
          (SELECT count(*) FROM rolls r WHERE r.off_vessel = k.vessel AND r.off_voyage = k.voyage) AS rolled_off,
          (SELECT count(*) FROM rolls r WHERE r.on_vessel = k.vessel AND r.on_voyage = k.voyage) AS rolled_on,
          count(*) FILTER (WHERE k.cycle_id = (SELECT max(cycle_id) FROM cycles)) AS remaining
        FROM keyed k WHERE k.vessel IS NOT NULL AND k.voyage IS NOT NULL GROUP BY 1, 2""",
    "next_sailing": with_ctes(KEYED, LINKS)
    + """
        SELECT k.shipment_ref, k.cycle_id, k.load_port, o.vessel AS from_vessel, o.voyage AS from_voyage,
          o.etd AS from_etd, k.vessel AS to_vessel, k.voyage AS to_voyage, k.etd AS to_etd,
          c.vessel AS next_vessel, c.voyage AS next_voyage, c.etd AS next_etd
        FROM keyed k JOIN links l ON l.cycle_id = k.cycle_id
        JOIN keyed o ON o.cycle_id = l.prev_cycle_id AND o.shipment_ref = k.shipment_ref
        LEFT JOIN LATERAL (
          SELECT vessel, voyage, etd FROM keyed c
          WHERE c.cycle_id = k.cycle_id AND c.load_port = k.load_port AND c.etd > o.etd
            AND (c.vessel <> o.vessel OR c.voyage <> o.voyage) AND c.vessel IS NOT NULL AND c.voyage IS NOT NULL
          ORDER BY etd, vessel, voyage LIMIT 1) c ON true
        WHERE o.vessel IS NOT NULL AND o.voyage IS NOT NULL AND k.vessel IS NOT NULL AND k.voyage IS NOT NULL
          AND (o.vessel <> k.vessel OR o.voyage <> k.voyage)""",
    "departure_forecast": VIEW_CTES
    + ","
    + DELAYS
    + """,
        once AS (SELECT movement_id, any_value(delay) AS delay FROM carried GROUP BY 1),
        ports_ AS (
          SELECT carrier, load_port, count(*) AS n, median(delay) AS mid, quantile_disc(delay, 0.9) AS late
          FROM carried GROUP BY 1, 2 HAVING count(*) >= 30),
        carriers AS (
          SELECT carrier, count(*) AS n, median(delay) AS mid, quantile_disc(delay, 0.9) AS late
          FROM carried GROUP BY 1 HAVING count(*) >= 30),
        everything AS (SELECT count(*) AS n, median(delay) AS mid, quantile_disc(delay, 0.9) AS late FROM once)
        SELECT v.shipment_ref, v.carrier, v.load_port, v.owner_email, v.etd,
          CASE WHEN p.n > 0 THEN 'carrier_port' WHEN c.n > 0 THEN 'carrier' ELSE 'all' END AS basis,
          coalesce(p.n, c.n, e.n) AS movements, coalesce(p.mid, c.mid, e.mid) / 3.6e9 AS median_delay,
          coalesce(p.late, c.late, e.late) / 3.6e9 AS p90_delay,
          v.etd + to_seconds(CAST(round(coalesce(p.mid, c.mid, e.mid) / 1e6) AS BIGINT)) AS expected_departure
        FROM keyed_view v LEFT JOIN ports_ p ON p.carrier = v.carrier AND p.load_port = v.load_port
        LEFT JOIN carriers c ON c.carrier = v.carrier CROSS JOIN everything e""",
    "punctuality_shifts": "WITH "
    + DELAYS
    + """,
        rows_ AS (SELECT DISTINCT movement_id, carrier, etd, delay > 24 * 3.6e9 AS late FROM carried WHERE carrier IS NOT NULL),
        months AS (SELECT DISTINCT carrier, date_trunc('month', etd) AS month FROM rows_),
        split AS (
          SELECT m.carrier, CAST(m.month AS DATE) AS shift_month,
            count(*) FILTER (WHERE r.etd < m.month) AS b, count(*) FILTER (WHERE r.etd >= m.month) AS a,
            avg(r.late::INT) FILTER (WHERE r.etd < m.month) AS sb, avg(r.late::INT) FILTER (WHERE r.etd >= m.month) AS sa,
            avg(r.late::INT) AS s
          FROM months m JOIN rows_ r ON r.carrier = m.carrier GROUP BY 1, 2),
        strong AS (
          SELECT *, b * a * (sa - sb) ** 2 / ((b + a) * s * (1 - s)) AS strength
          FROM split WHERE b >= 30 AND a >= 30 AND s NOT IN (0, 1))
        SELECT carrier, shift_month, b AS movements_before, a AS movements_after, sb AS late_share_before,
          sa AS late_share_after, strength
        FROM strong QUALIFY row_number() OVER (PARTITION BY carrier ORDER BY round(strength, 9) DESC, shift_month) = 1""",
    "schedule_conflicts": VIEW_CTES
    + """,
        flagged AS (
          SELECT *, coalesce(etd < (SELECT max(taken_at) FROM shipment_snapshots), false) AS overdue,
            coalesce(transship_etd < etd, false) AS connection_broken
          FROM keyed_view)
        SELECT shipment_ref, overdue, connection_broken, etd, transship_etd, carrier, client, load_port, vessel,
          voyage, transship_ports, transship_vessels, owner_email, booking_email, cs_email
        FROM flagged WHERE overdue OR connection_broken""",
    "shipment_versions": with_ctes(KEYED, LINKS)
    + f""",
        starts AS (
          SELECT k.shipment_ref, k.cycle_id FROM keyed k LEFT JOIN links l ON l.cycle_id = k.cycle_id
          WHERE NOT EXISTS (
            SELECT 1 FROM keyed o WHERE o.cycle_id = l.prev_cycle_id
              AND {" AND ".join(f"o.{c} IS NOT DISTINCT FROM k.{c}" for c in SNAPSHOT_COLS.split(", "))})),
        numbered AS (
          SELECT k.*, (SELECT count(*) FROM starts s
            WHERE s.shipment_ref = k.shipment_ref AND s.cycle_id <= k.cycle_id) AS version
          FROM keyed k)
        SELECT shipment_ref, version, min(cycle_id) AS first_cycle_id, max(cycle_id) AS last_cycle_id,
          max(cycle_id) = (SELECT max(cycle_id) FROM cycles) AS is_current,
          {SNAPSHOT_COLS.removeprefix("shipment_ref, ")}
        FROM numbered GROUP BY version, {SNAPSHOT_COLS}""",
    # quality
    "dangling_references": " UNION ALL ".join(
        f"""SELECT '{fk}' AS role, count(*) FILTER (WHERE m.{fk} IS NULL) AS null_rows,
              count(*) FILTER (WHERE m.{fk} IS NOT NULL AND t.{key} IS NULL) AS dangling_rows,
              count(DISTINCT m.{fk}) FILTER (WHERE m.{fk} IS NOT NULL AND t.{key} IS NULL) AS dangling_ids
            FROM movements m LEFT JOIN {table} t ON t.{key} = m.{fk}"""
        for fk, table, key in (
            ("origin_id", "ports", "location_id"),
            ("destination_id", "ports", "location_id"),
            ("vessel_id", "vessels", "vessel_id"),
            ("voyage_id", "voyages", "voyage_id"),
            ("client_id", "parties", "party_id"),
            ("reason_id", "transfer_reasons", "reason_id"),
            ("owner_id", "staff_users", "user_id"),
            ("booking_user_id", "staff_users", "user_id"),
            ("cs_user_id", "staff_users", "user_id"),
        )
    ),
    "snapshot_history_quality": with_ctes(LINKS)
    + f""",
        rows_ AS (SELECT cycle_id, {SNAPSHOT_COLS}, count(*) AS n FROM shipment_snapshots GROUP BY ALL),
        per_key AS (SELECT cycle_id, shipment_ref, count(*) AS variants, sum(n - 1) AS repeats FROM rows_ GROUP BY 1, 2)
        SELECT p.cycle_id, sum(repeats) AS repeated_rows, count(*) FILTER (WHERE variants >= 2) AS conflicting_refs,
          coalesce(any_value(p.cycle_id - l.prev_cycle_id - 1), 0) AS missing_before
        FROM per_key p JOIN links l ON l.cycle_id = p.cycle_id GROUP BY 1""",
    "cycle_manifest": with_ctes(LINKS)
    + """,
        per_key AS (SELECT cycle_id, shipment_ref, count(*) AS n FROM shipment_snapshots GROUP BY 1, 2)
        SELECT s.cycle_id, count(*) AS rows, count(DISTINCT s.shipment_ref) AS refs,
          (SELECT count(*) FROM per_key k WHERE k.cycle_id = s.cycle_id AND k.n > 1) AS multi_row_refs,
          min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at,
          any_value(l.prev_cycle_id) AS prev_cycle_id
        FROM shipment_snapshots s JOIN links l ON l.cycle_id = s.cycle_id GROUP BY 1""",
}


def reference_sql() -> dict[str, str]:
    """DuckDB SQL per job name."""
    return dict(_SQL)
