-- Every version of each username: file entries in entry order, then accepted requests.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c), versions AS (
    SELECT trim(username, (SELECT c FROM ws)) AS username,
           trim(approved_ip, (SELECT c FROM ws)) AS approved_ip,
           trim(employee_name, (SELECT c FROM ws)) AS employee_name,
           trim(department, (SELECT c FROM ws)) AS department,
           'entry' AS source, 0 AS part, entry_no AS pos
    FROM directory_entries
    WHERE username IS NOT NULL AND approved_ip IS NOT NULL AND employee_name IS NOT NULL AND department IS NOT NULL
    UNION ALL
    SELECT * FROM (
        SELECT trim(username, (SELECT c FROM ws)) AS username,
               trim(approved_ip, (SELECT c FROM ws)) AS approved_ip,
               trim(employee_name, (SELECT c FROM ws)) AS employee_name,
               trim(department, (SELECT c FROM ws)) AS department,
               'request' AS source, 1 AS part, request_id AS pos
        FROM directory_requests)
    WHERE username <> '' AND approved_ip <> '' AND employee_name <> '' AND department <> ''
)
SELECT username,
       CAST(row_number() OVER (PARTITION BY username ORDER BY part, pos) AS INTEGER) AS version,
       approved_ip, employee_name, department, source,
       row_number() OVER (PARTITION BY username ORDER BY part, pos)
           = count(*) OVER (PARTITION BY username) AS is_current
FROM versions
