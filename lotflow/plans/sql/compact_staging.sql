-- Each distinct staged lot with the number of rows that it stands for.
SELECT *, count(*) AS copies FROM staging GROUP BY ALL
