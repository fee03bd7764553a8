-- uses: typed_requisitions
SELECT * FROM typed_requisitions
WHERE row_no IN (SELECT min(row_no) FROM typed_requisitions GROUP BY banfn, bnfpo)
