SELECT facility AS "Health Facility", households AS "Households", population AS "Total Population",
    unallocated AS "Unallocated Households", nets AS "Total ITNs Required", bales AS "Bales Required",
    loose AS "Loose Nets"
FROM facility_plan
