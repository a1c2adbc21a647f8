-- One row per trimmed username: the values of its entry with the largest entry_no.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c), scanned AS (
    SELECT entry_no,
           trim(username, (SELECT c FROM ws)) AS username,
           trim(approved_ip, (SELECT c FROM ws)) AS approved_ip,
           trim(employee_name, (SELECT c FROM ws)) AS employee_name,
           trim(department, (SELECT c FROM ws)) AS department
    FROM directory_entries
    WHERE username IS NOT NULL AND approved_ip IS NOT NULL AND employee_name IS NOT NULL AND department IS NOT NULL
)
SELECT username, approved_ip, employee_name, department FROM (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY entry_no DESC) AS rn FROM scanned)
WHERE rn = 1
