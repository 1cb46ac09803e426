"""Independent DuckDB reference SQL for the expected result of each exam query, used in tests."""

from ledgerloom.functions.expected_sql import (
    FULL_NAME,
    code_list,
    build_report_lines_sql,
    format_report_date,
    rounded_mean,
    format_trimmed_decimal,
)

_SUBJECTS = code_list("subject")
_RESULT = "result_id, student_id, subject_id, exam_date, marks_obtained, grade"


def _grade_sql(marks_col: str) -> str:
    """Return SQL that looks up the grade by bucketing marks into 10% bands of the maximum."""
    scaled_max = "CAST(IF(max_marks > 0, max_marks, NULL) * 100 AS INT)"
    bucket = f"CAST({marks_col} * 1000 AS BIGINT) // {scaled_max}"
    grade_index = f"least(greatest(coalesce({bucket}, 0), 3), 9) - 2"
    return f"['F', 'E', 'D', 'C', 'B', 'A', 'A+'][{grade_index}]"


_VALIDATED_SUBMISSIONS = f"""
SELECT *, CASE WHEN subject_name IS NULL THEN 'NOT_FOUND'
               WHEN marks < 0 OR marks > max_marks THEN '-20010'
               WHEN marks = 0 AND max_marks = 0 THEN 'DIV_ZERO'
               WHEN student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
                   THEN 'FK' END AS error_code
FROM exam_requests LEFT JOIN ({_SUBJECTS}) USING (subject_id) WHERE kind = 'RECORD'
"""

_WITH_RESULTS = f"""
WITH recorded AS (
    SELECT *, row_number() OVER (ORDER BY seq) AS result_id, ts AS exam_date,
           {_grade_sql("marks")} AS grade
    FROM ({_VALIDATED_SUBMISSIONS}) WHERE error_code IS NULL
), corrections AS (
    SELECT c.seq, c.ts, c.actor, r.result_id, r.student_id, r.subject_id, c.marks AS new_marks,
           lag(c.marks, 1, r.marks) OVER (PARTITION BY r.result_id ORDER BY c.seq) AS old_marks
    FROM exam_requests AS c JOIN recorded AS r ON r.seq = c.target_seq AND r.seq < c.seq
    WHERE c.kind = 'CORRECT'
), results AS (
    SELECT *, IF(changes IS NULL, marks, final_marks) AS marks_obtained
    FROM recorded LEFT JOIN (
        SELECT result_id, count(*) AS changes, last(new_marks ORDER BY seq) AS final_marks
        FROM corrections GROUP BY ALL
    ) USING (result_id)
)"""

VALIDATE_SUBMISSIONS = f"SELECT seq, student_id, subject_id, marks, error_code FROM ({_VALIDATED_SUBMISSIONS})"

GRADE_MARKS = (
    f"{_WITH_RESULTS} SELECT seq, subject_id, marks, max_marks, grade FROM recorded"
)

RECORD_RESULTS = f"""
{_WITH_RESULTS} SELECT {_RESULT} FROM (SELECT *, marks AS marks_obtained FROM recorded)
"""

FINAL_RESULTS = f"{_WITH_RESULTS} SELECT {_RESULT} FROM results"

STORED_RESULTS = f"""
{_WITH_RESULTS}
SELECT {_RESULT}, seq AS recorded_seq, coalesce(changes, 0) AS correction_count FROM results
"""

CORRECT_MARKS = f"SELECT * EXCLUDE (recorded_seq) FROM ({STORED_RESULTS})"

GRADE_AUDIT = f"""
{_WITH_RESULTS}
SELECT row_number() OVER (ORDER BY seq) AS audit_id, result_id, student_id, subject_id, old_marks,
       new_marks, ts AS change_date, actor AS changed_by
FROM corrections
"""

FAIL_NOTIFICATIONS = f"""
{_WITH_RESULTS} SELECT seq, ts, student_id, subject_id FROM recorded WHERE grade = 'F'
"""

REPORT_CARDS = f"""
{_WITH_RESULTS}
SELECT student_id, {FULL_NAME} AS student_name,
       row_number() OVER (PARTITION BY student_id ORDER BY subject_name, result_id) AS row_no,
       result_id, subject_name, marks_obtained, grade, exam_date
FROM results JOIN students USING (student_id)
"""

_CARD_DETAILS = f"""
SELECT student_id, row_no,
       concat(rpad(subject_name, 25, ' '), ' | ', lpad({format_trimmed_decimal("marks_obtained")}, 10, ' '),
              ' | ', lpad(grade, 10, ' '), ' | ', {format_report_date("exam_date")}) AS line_text
FROM ({REPORT_CARDS})
"""

REPORT_CARD_LINES = build_report_lines_sql(
    "FROM students",
    _CARD_DETAILS,
    "student_id",
    54,
    [
        f"'STUDENT REPORT CARD : ' || {FULL_NAME}",
        "SUBJECT                   |      MARKS |      GRADE | DATE",
        "--------------------------+------------+------------+-----------",
    ],
)

STALE_GRADES = f"""
{_WITH_RESULTS}
SELECT result_id, student_id, subject_id, marks_obtained, grade,
       {_grade_sql("marks_obtained")} AS due_grade,
       coalesce(marks_obtained < 0 OR marks_obtained > max_marks, false) AS out_of_range
FROM results WHERE due_grade != grade OR out_of_range
"""

SUBJECT_GRADE_SUMMARY = f"""
{_WITH_RESULTS}
SELECT subject_id, s.subject_name, count(result_id) AS result_count,
       count(DISTINCT student_id) AS student_count, count(*) FILTER (grade = 'A+') AS grade_a_plus,
       {", ".join(f"count(*) FILTER (grade = '{g}') AS grade_{g.lower()}" for g in "ABCDEF")},
       CAST({rounded_mean("sum(marks_obtained)", "count(marks_obtained)")} AS DECIMAL(6, 2))
           AS mean_marks,
       median(CAST(marks_obtained AS DECIMAL(7, 3))) AS median_marks
FROM ({_SUBJECTS}) AS s LEFT JOIN results USING (subject_id) GROUP BY 1, 2
"""

SUBJECT_MERIT_LIST = f"""
{_WITH_RESULTS}, latest AS (
    SELECT subject_id, student_id, count(*) AS attempts, max(result_id) AS result_id,
           last(marks_obtained ORDER BY result_id) AS marks_obtained
    FROM results WHERE student_id IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY subject_id ORDER BY marks_obtained DESC) AS merit_rank,
       (rank() OVER (PARTITION BY subject_id ORDER BY marks_obtained) - 1)
           / count(*) OVER (PARTITION BY subject_id) AS share_below
FROM latest WHERE marks_obtained IS NOT NULL
UNION ALL SELECT *, NULL, NULL FROM latest WHERE marks_obtained IS NULL
"""

RESIT_OUTCOMES = f"""
{_WITH_RESULTS}, careers AS (
    SELECT subject_id, list(grade = 'F' ORDER BY seq) AS fails
    FROM recorded WHERE student_id IS NOT NULL GROUP BY subject_id, student_id
)
SELECT subject_id, count(*) AS student_count, count(*) FILTER (fails[1]) AS failed_first,
       count(*) FILTER (fails[1] AND len(fails) > 1) AS resat,
       count(*) FILTER (fails[1] AND list_contains(fails, false)) AS passed_later
FROM careers GROUP BY ALL
"""
