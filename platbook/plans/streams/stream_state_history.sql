-- uses: state_history
SELECT * FROM state_history
