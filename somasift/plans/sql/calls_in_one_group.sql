-- uses: labelled_calls
SELECT '' AS grp, * FROM labelled_calls
