"""Thirteen hand-written order lines covering ties, NULLs, price boundaries, noon
and midnight. All names and values are made up for the tests."""

from __future__ import annotations

import os

from ordersight.sources.csv_files import read_headerless

EDGE_CSV = """\
1,1,Ada,10,rice,Food,card,5,2.00,2021-01-05,9:15 AM,China,Wuhan,a.example,t1,Y,
2,1,Ada,11,lamp,Home,card,5,10.00,2021-01-05,12:00 PM,China,Wuhan,a.example,t2,Y,
3,2,Bo,12,pen,Office,wallet,2,0.50,2020-03-01,12:30 AM,China,Xian,a.example,t3,Y,
4,3,Cy,12,pen,Office,card,7,0.00,2019-07-04,3:00 PM,Peru,Lima,a.example,t4,Y,
5,3,Cy,13,tea,Food,wallet,5,1.00,2018-12-31,11:59 PM,Peru,Lima,a.example,t5,Y,
6,4,"Di, Jr.",10,rice,Food,card,1,0.99,2017-06-01,9:45 AM,Chad,Sarh,b.example,t6,Y,
7,2,Bo,11,lamp,Home,card,3,10.00,2021-02-01,1:00 PM,China,Xian,a.example,t7,N,declined
8,2,Bo,13,tea,Food,wallet,1,1.00,2021-02-02,2:00 AM,China,Xian,b.example,t8,N,timeout
9,4,"Di, Jr.",14,,Home,card,1,4.00,2021-01-05,9:15 AM,Chad,Sarh,c.example,t9,Y,
10,3,Cy,13,tea,Food,card,,1.00,2018-12-31,11:00 PM,Peru,Lima,c.example,t10,Y,
11,1,Ada,10,rice,Food,card,9,2.00,2021-01-06,8:00 AM,China,Wuhan,a.example,t11,y,
12,5,Ed,10,rice,Food,card,4,2.00,2020-03-01,4:00 AM,,,c.example,t12,Y,
13,5,Ed,10,rice,Food,card,4,2.00,2020-03-02,4:00 PM,,,c.example,t13,Y,
"""

EDGE_LINES = EDGE_CSV.splitlines()


def edge_sales(spark, folder: str):
    path = os.path.join(folder, "edge.csv")
    with open(path, "w") as fh:
        fh.write(EDGE_CSV)
    return read_headerless(spark, path)
