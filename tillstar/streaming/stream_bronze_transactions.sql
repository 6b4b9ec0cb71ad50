-- uses: bronze_transactions
SELECT * FROM bronze_transactions
