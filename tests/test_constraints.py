"""One made-up row for each way to break the schema's rules, and none among sound rows."""

from builders import claim, notice, remit, task, warehouse

from claimflow.operators import quality


def violations(w):
    return {(r["table_name"], r["constraint"]): r["violations"] for r in quality.check_constraints(w).collect() if r["violations"]}


def test_broken_rules_are_counted_and_sound_rows_are_not(spark):
    sound = [claim("A", paid=50, resp=0), claim("B", status="Denied", denied=True, resp=0)]
    notices, remits = [notice("N1", "B")], [remit("R1", "A", 50)]
    assert violations(warehouse(spark, sound, notices, remits, [task("T1", "A")])) == {}
    broken = [
        *sound,
        claim("C", billed=-5, resp=0),
        claim("D", status="Pending", resp=0),
        claim("E", age=10, service_age=4, resp=0),
        claim("F" * 21, resp=0),
    ]
    tasks = [task("T1", "A"), task("T2", "A"), task("T3", "B", priority="Soon")]
    found = violations(warehouse(spark, broken, notices, [*remits, remit("R2", "A", 5, method=None)], tasks))
    assert found.items() >= {
        ("claims", "range:billed_amount"): 1,
        ("claims", "allowed:claim_status"): 1,
        ("claims", "check:submission_on_or_after_service"): 1,
        ("claims", "length:claim_id<=20"): 1,
        ("payments", "not_null:payment_method"): 1,
        ("followup_tasks", "allowed:priority"): 1,
    }.items()
    repeated = {key: n for key, n in found.items() if key[0] == "followup_tasks" and "claim_id,task_type" in key[1]}
    assert list(repeated.values()) == [1]
