import random

from prodlytics.operators.linkage import link_records
from prodlytics.sources.tables import load_table
from tests.oracle import data_dir
from tests.rows import table


def test_planted_duplicates_are_found(spark):
    """Real records, and copies of a tenth of them under new ids with changed details."""
    rng = random.Random(3)
    rows = {}
    for r in load_table(spark, data_dir("sf0.01"), "customer_shards").collect():
        if r.uid < 99999999999:
            rows.setdefault(r.uid, r.asDict())
    planted = {}
    for n, r in enumerate(rng.sample([r for r in rows.values() if r["username"]], 100)):
        copy = r | {"id": 10**9 + n, "uid": 9 * 10**9 + n, "shard": 9}
        change = n % 4
        if change == 0:  # another address, same name and time of registration
            copy["email"] = f"new{n}@other.example"
        elif change == 1:  # an address with a tag, another name
            copy |= {"email": r["email"].upper().replace("@", "+shop@"), "username": f"other{n}"}
        elif change == 2:  # only the account id is the same
            copy |= {"uid": r["uid"], "email": f"x{n}@other.example", "username": None, "register_time": n}
        else:  # another address and time; name, country, language and platform agree
            copy |= {"email": f"y{n}@other.example", "register_time": n}
        planted[copy["id"]] = r["id"], change
        rows[n] = copy
    got = {r.id: r for r in link_records(table(spark, "customer_shards", rows.values())).collect()}
    assert len(got) == len(rows)
    found = {i for i, (original, _) in planted.items() if got[i].person_id == original}
    for change in (0, 1, 2):
        assert all(i in found for i, (_, c) in planted.items() if c == change)
    assert len(found) >= 90  # recall of 0.9 and more
    wrong = [r for r in got.values() if r.person_id != r.id and planted.get(r.id, (None,))[0] != r.person_id]
    assert len(wrong) <= 1  # precision of 0.99 and more


def test_common_values_link_nobody(spark):
    rows = [dict(id=i, shard=0, uid=i, email=f"{i}@mail.example" if i % 2 else "", username="admin", reg_country="Unknown",
                 language=1, register_platform="win", register_time=i // 50) for i in range(500)]
    rows += [rows[3], rows[4] | {"id": 1000, "shard": 1}, rows[0] | {"uid": 99999999999, "id": 2000}]
    got = {(r.shard, r.id): (r.person_id, r.records) for r in link_records(table(spark, "customer_shards", rows)).collect()}
    assert len(got) == 501 and got[1, 1000] == got[0, 4] == (4, 2)
    assert all(v == (i, 1) for (s, i), v in got.items() if i not in (4, 1000))
    assert link_records(table(spark, "customer_shards", [])).collect() == []
