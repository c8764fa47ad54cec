"""Tests for company groups and employee identities against brute-force connected components."""

from benefold.duckdb_sql import resolve_query
from benefold.plans.companies.groups import company_groups
from benefold.plans.employees.identities import employee_identities
from tests.brute_force import components
from tests.support import assert_rows, rows, run_sql

COMPANY_LINKS_SQL = resolve_query("""
-- uses: typed_employees
SELECT employee.company_ein, owner.company_ein AS owner
FROM typed_employees employee JOIN company_lookup owner USING (domain)
WHERE employee.company_ein IN (SELECT company_ein FROM company_lookup)
  AND owner.company_ein IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT person_id) >= 2
UNION SELECT company_ein, company_ein FROM company_lookup WHERE company_ein IS NOT NULL
""")
PERSON_EMAILS_SQL = resolve_query("""
-- uses: typed_employees
SELECT person_id, CASE WHEN email_valid THEN lower(bare_email) END AS address
FROM typed_employees
WHERE person_id IS NOT NULL
""")


def test_company_groups(spark, data_dir):
    groups = components(rows(run_sql(data_dir, COMPANY_LINKS_SQL)))
    expected = [(ein, min(group), len(group)) for group in groups for ein in group]
    assert_rows(company_groups(spark, data_dir), expected)


def test_employee_identities(spark, data_dir):
    expected = []
    for group in components(
        set(edge) - {None} for edge in rows(run_sql(data_dir, PERSON_EMAILS_SQL))
    ):
        ids = [node for node in group if isinstance(node, int)]
        expected += [
            (person_id, min(ids), len(ids), len(group) - len(ids)) for person_id in ids
        ]
    assert_rows(employee_identities(spark, data_dir), expected)
