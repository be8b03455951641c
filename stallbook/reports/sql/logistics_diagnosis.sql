-- uses: state_logistics
SELECT state, lines, freight_pct,
       if(freight_pct >= 13.5, if(freight_pct > 16, 'review', 'optimizable'), 'efficient')
           AS diagnosis
FROM state_logistics
WHERE lines > 100
ORDER BY freight_pct DESC NULLS LAST, state
