"""DuckDB SQL equivalents of the plans in :mod:`caseledger.plans.documents`."""

from caseledger.plans.shared_sql import (
    DAYS_CTE,
    ENVELOPES_CTE,
    MORTALITY_RATE,
    SINCE_CUTOFF,
    VACCINATION_RATE,
    format_each,
    envelope_image,
)
from caseledger.schemas import DOCUMENT

_FIELDS = ", ".join(DOCUMENT.names)
_VALUE_FIELDS = format_each("value.{0} AS {0}", DOCUMENT.names)

SINK_DOCUMENTS = f"""
WITH routed AS (
    SELECT seq, CASE topic WHEN 'sourceA' THEN 'sink' ELSE 'sourceB' END AS collection,
           CASE topic WHEN 'sourceA' THEN sha256(topic || '@' || seq) ELSE value._id END AS doc_id,
           value._id AS value_id, {_VALUE_FIELDS}
    FROM doc_messages WHERE topic IN ('sourceA', 'sourceB') AND value IS NOT NULL
)
SELECT * FROM routed WHERE doc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection, doc_id ORDER BY seq DESC) = 1
"""

PUBLISH_DOCUMENT_CHANGES = f"""
SELECT seq, 'test.source' AS topic, doc_id, op, ts, removed,
       CASE WHEN op = 'update' THEN kept WHEN op IN ('insert', 'replace') THEN doc END
           AS full_document
FROM (SELECT DISTINCT * FROM doc_changes)
LEFT JOIN (SELECT doc_id, struct_pack({_FIELDS}) AS kept FROM stored_docs) USING (doc_id)
"""

PROJECT_DOCUMENT_FIELDS = """
SELECT seq, topic, CASE WHEN key IS NOT NULL THEN {'id': key.id} END AS key,
       CASE WHEN value IS NOT NULL THEN {
           '_id': value._id, 'amount': value.amount,
           'props': CASE WHEN value.props IS NOT NULL THEN {'k': value.props.k} END
       } END AS allowed,
       CASE WHEN value IS NOT NULL THEN {
           '_id': value._id, 'kind': value.kind, 'location': value.location,
           'amount': value.amount, 'tags': value.tags,
           'props': CASE WHEN value.props IS NOT NULL
                         THEN {'k': value.props.k, 'src_rev': value.props.src_rev} END
       } END AS blocked
FROM doc_messages
"""

RENAME_DOCUMENT_FIELDS = """
SELECT seq, topic,
       CASE WHEN key IS NOT NULL THEN {'site_id': key.id, 'shard': key.shard} END AS key,
       CASE WHEN value IS NOT NULL THEN {
           '_id': value._id, 'site_kind': value.kind, 'location': value.location,
           'doses': value.amount, 'note': value.note, 'tags': value.tags,
           'props': CASE WHEN value.props IS NOT NULL THEN {
               'level': value.props.k, 'src_name': value.props.src_name,
               'src_rev': value.props.src_rev
           } END
       } END AS value
FROM doc_messages
"""

RENAME_DOCUMENT_FIELDS_BY_PATTERN = """
SELECT seq, topic, key,
       CASE WHEN value IS NOT NULL THEN {
           'doc_id': value._id, 'kind': value.kind, 'location': value.location,
           'amount': value.amount, 'note': value.note, 'tags': value.tags,
           'props': CASE WHEN value.props IS NOT NULL THEN {
               'k': value.props.k, 'source_name': value.props.src_name,
               'source_rev': value.props.src_rev
           } END
       } END AS value
FROM doc_messages
"""

UPSERT_DOCUMENTS = f"""
SELECT * FROM (
    SELECT *, NULL::BIGINT AS last_seq FROM stored_docs
    UNION ALL
    SELECT value._id, {_VALUE_FIELDS}, seq
    FROM doc_messages WHERE topic = 'sourceB' AND value._id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_seq DESC NULLS LAST) = 1
"""

UPSERT_DOCUMENTS_WITH_DELETES = f"""
SELECT * EXCLUDE (gone) FROM (
    SELECT *, NULL::BIGINT AS last_seq, false AS gone FROM stored_docs
    UNION ALL
    SELECT key.id, {_VALUE_FIELDS}, seq, value IS NULL
    FROM doc_messages WHERE topic = 'sourceB' AND key.id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_seq DESC NULLS LAST) = 1 AND NOT gone
"""

SYNC_COLLECTION_FROM_CHANGES = f"""
WITH {ENVELOPES_CTE}, deciding AS (
    SELECT row_id, seq, op, {envelope_image("after")} AS image
    FROM envelopes WHERE topic = 'covid.covid_data' AND status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY seq DESC, partition_no DESC, offset_no DESC) = 1
)
SELECT row_id::VARCHAR AS doc_id, seq AS last_seq, image.* FROM deciding WHERE op <> 'd'
"""

_UPDATED_FIELDS = format_each(
    """CASE WHEN op IN ('insert', 'replace') THEN doc.{0}
            WHEN op <> 'update' THEN replay.{0}
            WHEN list_contains(removed, '{0}') THEN NULL
            ELSE coalesce(doc.{0}, replay.{0}) END""",
    DOCUMENT.names,
)
APPLY_DOCUMENT_CHANGES = f"""
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY seq) AS step
    FROM (SELECT DISTINCT * FROM doc_changes)
), replay AS (
    SELECT doc_id, 0::BIGINT AS step, stored_docs.doc_id IS NOT NULL AS present, {_FIELDS}
    FROM stored_docs FULL JOIN (SELECT DISTINCT doc_id FROM doc_changes) USING (doc_id)
    UNION ALL
    SELECT replay.doc_id, steps.step,
           op IN ('insert', 'replace') OR (present AND op <> 'delete'), {_UPDATED_FIELDS}
    FROM replay JOIN steps ON steps.doc_id = replay.doc_id AND steps.step = replay.step + 1
)
SELECT doc_id, {_FIELDS} FROM replay
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY step DESC) = 1 AND present
"""

FILTER_DOCUMENT_CHANGES = """
SELECT seq, doc_id, op, ts, doc.kind AS kind, doc.location AS location, doc.amount AS amount,
       doc.props.k AS level
FROM doc_changes
WHERE op IN ('insert', 'update', 'replace') AND lower(strip_accents(doc.kind)) = 'clinic'
"""

REPORT_TO_DOCUMENTS = f"""
WITH {DAYS_CTE}
SELECT location || '|' || strftime(month, '%Y-%m') AS doc_id, location, month,
       count(*)::INT AS day_count,
       list(struct_pack(date, mortality_rate, vaccination_rate) ORDER BY date) AS days
FROM report_days GROUP BY location, month
"""

SITE_VIEW_FROM_TWO_FEEDS = f"""
WITH site_versions AS (
    SELECT doc_id, NULL AS seq, false AS gone, kind, location, amount FROM stored_docs
    UNION ALL
    SELECT key.id, seq, value IS NULL, value.kind, value.location, value.amount
    FROM doc_messages WHERE topic = 'sourceB' AND key.id IS NOT NULL
), sites AS (
    FROM site_versions
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC NULLS LAST) = 1 AND NOT gone
), figure_versions AS (
    SELECT *, NULL AS seq, false AS gone FROM snapshot_old
    UNION ALL
    SELECT row_id, after.*, seq, op = 'd' FROM row_changes WHERE source_table = 'covid_data'
), figures AS (
    FROM figure_versions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq DESC NULLS LAST) = 1 AND NOT gone
), newest AS (
    FROM figures WHERE {SINCE_CUTOFF}
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC, row_id DESC) = 1
)
SELECT doc_id, kind, location, amount, row_id, date,
       {MORTALITY_RATE} AS mortality_rate, {VACCINATION_RATE} AS vaccination_rate
FROM sites LEFT JOIN newest USING (location)
"""
