-- Reading the delimited copy back gives exactly the snapshot rows.
SELECT * FROM member_snapshots
