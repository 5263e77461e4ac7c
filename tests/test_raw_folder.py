from trustgraph.sources.raw_folder import load_raw_folder


def test_every_file_is_reported_with_its_first_bad_line(spark, workdir):
    files = {  # made-up lines, some of them broken on purpose
        "reviews-1.json": '{"reviewerID":"a","asin":"p","overall":5.0}\n\nnot json\n{"asin":"p"}\n',
        "edges-1.csv": "a,p,1.0\n" * 500 + "\n" + "b,p,x\n" + "b,q,0.5",
        "movies-1.csv": 'movieId,title,genres\r\n1,"A, B",Drama\r\n\r\n2,"cut\r\n',
        "tags-1.csv": "userId,movieId,tag,timestamp\n1,1,fun,5\n",
        "notes.txt": "not read\n",
    }
    for name, text in files.items():
        with open(f"{workdir}/{name}", "w", newline="") as f:
            f.write(text)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, 1000)  # so that several tasks read the edges
    try:
        found = {tuple(r) for r in load_raw_folder(spark, workdir, f"{workdir}/out").collect()}
    finally:
        spark.conf.set(key, before)
    assert found == {("reviews-1.json", "reviews", 4, 1, 2, 3), ("edges-1.csv", "edges", 503, 501, 2, 501),
                     ("movies-1.csv", "movies", 4, 1, 1, 4), ("tags-1.csv", "tags", 2, 1, 0, None)}
    assert spark.read.parquet(f"{workdir}/out/edges").count() == 501
    rejects = spark.read.parquet(f"{workdir}/out/rejects").where("kind = 'edges'").select("line_no", "value").collect()
    assert sorted(map(tuple, rejects)) == [(501, ""), (502, "b,p,x")]


def test_report_is_made_without_the_raw_files(spark, workdir):
    files = {"edges-1.csv": "a,p,1.0\n\n", "edges-2.csv": "", "edge.csv": "not read\n", "my-tags-1.csv": "not read\n"}
    for name, text in files.items():
        with open(f"{workdir}/{name}", "w") as f:
            f.write(text)
    report = load_raw_folder(spark, workdir, f"{workdir}/out")
    assert [tuple(r) for r in report.collect()] == [("edges-1.csv", "edges", 2, 1, 1, 2)]
    assert all("/out/" in file for file in report.inputFiles())
    assert spark.read.parquet(f"{workdir}/out/tags").count() == 0
