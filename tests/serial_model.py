"""Plain-Python models of the counter request jobs: one request at a time,
in seq order, against dictionaries.  Used to check the Spark jobs."""

from __future__ import annotations

from decimal import Decimal

import duckdb


def _q(con, sql):
    return con.execute(sql).fetchall()


def load_state(path: str) -> dict:
    con = duckdb.connect()
    t = {n: f"read_parquet('{path}/{n}.parquet')" for n in
         ["copies", "members", "employees", "loans", "loan_returns", "fines", "desk_requests"]}
    s = {
        "status": {c: st for c, st in _q(con, f"SELECT copy_id, status FROM {t['copies']}")},
        "members": {m for (m,) in _q(con, f"SELECT member_id FROM {t['members']}")},
        "employees": {e for (e,) in _q(con, f"SELECT employee_id FROM {t['employees']}")},
        "loans": {l: (m, c, due) for l, m, c, due in
                  _q(con, f"SELECT DISTINCT loan_id, member_id, copy_id, due_date FROM {t['loans']}")},
        "returned": {l for (l,) in _q(con, f"SELECT DISTINCT loan_id FROM {t['loan_returns']}")},
        "return_loan": {r: l for r, l in
                        _q(con, f"SELECT DISTINCT return_id, loan_id FROM {t['loan_returns']}")},
        "fines": {f: [paid, r] for f, paid, r in
                  _q(con, f"SELECT fine_id, paid, return_id FROM {t['fines']}")},
        "requests": _q(con, f"SELECT seq, kind, request_date, member_id, copy_id, employee_id, "
                            f"due_date, loan_id, fine_id FROM {t['desk_requests']} ORDER BY seq"),
        "max_loan": _q(con, f"SELECT coalesce(max(loan_id), 0) FROM {t['loans']}")[0][0],
        "max_return": _q(con, f"SELECT coalesce(max(return_id), 0) FROM {t['loan_returns']}")[0][0],
        "max_fine": _q(con, f"SELECT coalesce(max(fine_id), 0) FROM {t['fines']}")[0][0],
    }
    return s


def replay(path: str, max_open: int = 3, rate: Decimal = Decimal("1.00")) -> dict:
    """seq -> (seq, kind, accepted, reason) for every request of the four kinds."""
    s = load_state(path)
    status, loans, fines = s["status"], s["loans"], s["fines"]
    closed = set(s["returned"])
    return_loan = dict(s["return_loan"])
    next_loan, next_return, next_fine = s["max_loan"], s["max_return"], s["max_fine"]

    def member_of_fine(f):
        loan = return_loan.get(fines[f][1])
        return loans[loan][0] if loan in loans else None

    def open_count(m):
        return sum(1 for l, (lm, _, _) in loans.items() if lm == m and l not in closed)

    def owes(m):
        return any(paid is False and member_of_fine(f) == m for f, (paid, _) in fines.items())

    out = {}
    for seq, kind, d, m, c, e, due, loan, fine in s["requests"]:
        if kind == "checkout":
            st = status.get(c) if c is not None else None
            if st is not None and st != "available":
                r = "copy_unavailable"
            elif m is not None and open_count(m) >= max_open:
                r = "loan_limit"
            elif m is not None and owes(m):
                r = "unpaid_fines"
            elif None in (d, due, m, c, e):
                r = "missing_value"
            elif due < d:
                r = "due_before_loan"
            elif m not in s["members"] or c not in status or e not in s["employees"]:
                r = "unknown_reference"
            else:
                r = None
                next_loan += 1
                loans[next_loan] = (m, c, due)
                status[c] = "on_loan"
        elif kind == "reserve":
            st = status.get(c) if c is not None else None
            if c is None or c not in status or st is None:
                r = "copy_not_found"
            elif st != "on_loan":
                r = "copy_not_on_loan"
            elif d is None or m is None:
                r = "missing_value"
            elif m not in s["members"]:
                r = "unknown_reference"
            else:
                r = None
        elif kind == "return":
            if loan is None or d is None:
                r = "missing_value"
            elif loan in closed:
                r = "already_returned"
            elif loan not in loans:
                r = "unknown_reference"
            else:
                r = None
                closed.add(loan)
                next_return += 1
                return_loan[next_return] = loan
                lm, lc, ldue = loans[loan]
                if lc in status:
                    status[lc] = "available"
                if d > ldue:
                    next_fine += 1
                    fines[next_fine] = [False, next_return]
        elif kind == "pay":
            r = None
            if fine in fines:
                fines[fine][0] = True
        else:
            continue
        out[seq] = (seq, kind, r is None, r)
    return out
