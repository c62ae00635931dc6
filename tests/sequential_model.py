"""Plain sequential models of patches and bulk jobs: one command at a time, in order.

They restate the rules in the most direct way, to check the set-based
operators against.
"""

from __future__ import annotations

STATUSES = {"pending", "approved", "rejected", "shipped", "delivered", "cancelled"}


def apply_patches_in_order(orders: dict, patches: list[dict]) -> tuple[dict, list[dict]]:
    """orders: id -> dict(status, notes, version, updated_at, supplier_id); patches sorted by seq."""
    state = {k: dict(v) for k, v in orders.items()}
    out = []
    for p in patches:
        o = state.get(p["order_id"])
        row = {"seq": p["seq"], "order_id": p["order_id"]}
        if o is None:
            row.update(outcome="not_found", old_status=None, new_status=None, version=None, supplier_id=None)
        else:
            old = o["status"]
            row.update(old_status=old, supplier_id=o["supplier_id"])
            st = p["status"]
            if st is not None and st.lower() not in STATUSES:
                row.update(outcome="bad_request", new_status=None)
            elif old == "cancelled":
                row.update(outcome="conflict", new_status=None)
            else:
                if st is not None or p["notes"] is not None:
                    if st is not None:
                        o["status"] = st
                    if p["notes"] is not None:
                        o["notes"] = p["notes"]
                    o["version"] += 1
                    o["updated_at"] = p["ts"]
                row.update(outcome="ok", new_status=o["status"])
            row["version"] = o["version"]
        out.append(row)
    return state, out


def apply_bulk_in_order(orders: dict, commands: list[dict]) -> tuple[dict, list[dict]]:
    """commands sorted by (seq, pos): dict(job_id, seq, pos, order_id, action, ts)."""
    state = {k: dict(v) for k, v in orders.items()}
    out = []
    for c in commands:
        o = state.get(c["order_id"])
        row = {"job_id": c["job_id"], "pos": c["pos"], "order_id": c["order_id"], "action": c["action"]}
        if o is None:
            row.update(outcome="failed", status=None, version=None, flagged=None)
        else:
            a = c["action"]
            target = {"approve": "approved", "reject": "rejected"}.get(a)
            if a == "flag":
                o["flagged"] = True
                o["version"] += 1
                o["updated_at"] = c["ts"]
                ok = True
            elif o["status"] == "pending":
                o["status"] = target
                o["version"] += 1
                o["updated_at"] = c["ts"]
                ok = True
            else:
                ok = o["status"] == target
            row.update(
                outcome="completed" if ok else "failed",
                status=o["status"],
                version=o["version"],
                flagged=o["flagged"],
            )
        out.append(row)
    return state, out


def replay_in_time_order(orders: dict, patches: list[dict], commands: list[dict]) -> tuple[dict, list[dict]]:
    """Edits and bulk commands together, ordered by (ts, edits first, seq, pos)."""
    state = {k: dict(v) for k, v in orders.items()}
    items = [(p["ts"], 0, p["seq"], 0, "patch", p) for p in patches]
    items += [(c["ts"], 1, c["seq"], c["pos"], "bulk", c) for c in commands]
    items.sort(key=lambda t: t[:4])
    out = []
    for ts, src, seq, pos, kind, c in items:
        o = state.get(c["order_id"])
        row = {"src": src, "seq": seq, "pos": pos, "order_id": c["order_id"]}
        if kind == "patch":
            _, res = apply_patches_in_order({c["order_id"]: o} if o else {}, [c])
            if o is not None:
                state[c["order_id"]] = _[c["order_id"]]
            row.update(outcome=res[0]["outcome"], version=res[0]["version"])
        else:
            _, res = apply_bulk_in_order({c["order_id"]: o} if o else {}, [c])
            if o is not None:
                state[c["order_id"]] = _[c["order_id"]]
            row.update(outcome=res[0]["outcome"], version=res[0]["version"])
        o2 = state.get(c["order_id"])
        row["status_after"] = o2["status"] if o2 else None
        out.append(row)
    return state, out
