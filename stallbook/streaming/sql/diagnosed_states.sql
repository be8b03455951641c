-- uses: logistics_diagnosis
SELECT s.*, diagnosis FROM state_logistics s LEFT JOIN logistics_diagnosis USING (state)
